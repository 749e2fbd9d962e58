"""Main text of small pages written for these tests."""

import random
import zlib

from meteoflow.llm.main_text import constant_texts, extract_main_text, main_text, merge, read_page, skeleton

FRAME = (
    "<html><head><title>T</title><style>p{{}}</style><script>var x='<p>no</p>'</script></head><body class='has-sidebar'>"
    "<header>Site</header><nav><ul><li>Menu</ul></nav>{}<aside>Side</aside><form>Name<input></form><footer>&copy; us</footer></body></html>"
)


def test_marked_article():
    article = (
        "<div class='cookie-notice'>We use cookies</div><article><h1>Tom &amp; Jerry</h1><div class=ad>Buy</div><p><b>One\n two<br><p>three&nbsp;&#233;"
        "<ul><li>x<li>y</ul><section class='comments'><article>me too</article></section></article>"
    )
    assert main_text(FRAME.format(article), set()) == "Tom & Jerry\nOne two\nthree é\nx\ny"


def test_template_of_a_host_without_marks(spark):
    page = "<body><div><span>Welcome to our site</span></div><div>{}</div></body>"
    rows = [(k, f"http://h.example/{k}", page.format(f"<p>Story {k}</p><p>End {k}</p>")) for k in range(5)]
    rows += [(10, None, None), (11, "no url", ""), (12, "http://other.example/", "<p>alone"), (12, "http://other.example/", "<p>alone")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    texts = {r.page_id: r.text for r in got}
    assert texts == {k: f"Story {k}\nEnd {k}" for k in range(5)} | {10: "", 11: "", 12: "alone"}


def texts_of(spark, pages):
    rows = [(k, f"http://h.example/{k}", page) for k, page in enumerate(pages)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(got, key=lambda r: r.page_id)]


def test_lists_footers_and_deep_texts_of_a_template(spark):
    page = (
        "<div class=top><a>Home</a> <a>About</a></div><div class=way><a>Home</a> <a>Part {0}</a></div>"
        "<div class=text><p>Story {0} by <b>us</b></p></div><div class=end><p>Made here</p><p>All rights kept</p></div>" + "<div>" * 3000 + "Far down"
    )
    assert texts_of(spark, [page.format(k) for k in range(5)]) == [f"Part {k}\nStory {k} by us" for k in range(5)]


def test_template_inside_the_article(spark):
    page = "<article><h1>Title {0}</h1><p>Story {0}</p>{1}<p>Read us every day</p></article>"
    copy = page.format(9, "<ul><li>Only here</ul>")
    rare = ["<h2>Sources</h2>" if k < 3 else "" for k in range(8)]
    wanted = [f"Title {k}\nStory {k}" + "\nSources" * (k < 3) for k in range(8)] + ["Title 9\nStory 9\nOnly here"] * 9
    assert texts_of(spark, [page.format(k, x) for k, x in enumerate(rare)] + [copy] * 9) == wanted


def test_deep_and_broken_pages():
    assert main_text("<div>" * 5000 + "deep", set()) == "deep"
    assert main_text("<p>a</b></i><p>b & c &unknown; <", set()).startswith("a\nb & c &unknown;")


def test_no_markup_stops_the_reader():
    assert main_text("<p>a<![foo[x]]>b</p><![if IE]>c<![endif]><!DOCTYPE [<!x", set()).startswith("ab\nc")
    rng = random.Random(1)
    parts = ["<", ">", "!", "[", "]", "--", "<![", "]]>", "<!", "<?", "</", "p", " a='", '"', "&#", "x;", "CDATA[", "<script>", "<!--", "DOCTYPE", "t", "/>"]
    for _ in range(3000):
        main_text("".join(rng.choices(parts, k=rng.randrange(12))), set())


def test_a_wrapper_is_no_furniture():
    text = "<nav>Menu</nav><p>A story long enough to fill most of the page.</p>"
    story = "A story long enough to fill most of the page."
    assert main_text(f"<body class='has-sidebar'>{text}</body>", set()) == story
    assert main_text(f"<form id='aspnet'>{text}</form>", set()) == story
    assert main_text(f"<div class='with-sidebar'><h1>Title</h1>{text}<div class=comments>{'Bad! ' * 5}</div></div>", set()) == f"Title\n{story}"
    assert main_text(f"<div><h1>Title</h1>{text}</div><div class=comments>{'<article>I disagree.</article>' * 20}</div>", set()) == f"Title\n{story}"


def test_headers_of_articles_stay():
    for name in ("entry-header", "header"):
        assert main_text(f"<header>Site</header><article><div class='{name}'><h1>Title</h1></div><p>Text</article>", set()) == "Title\nText"
    assert main_text("<div class='site-header'><h1>Site</h1></div><div class='post-header'><h2>Title</h2></div><p>Text", set()) == "Title\nText"


def test_headings_that_articles_share_stay(spark):
    page = "<article><h1>Soup {0}</h1><h2>Ingredients</h2><p>{0} carrots</p><h2>Method</h2><p>Boil {0} minutes</p></article>"
    wanted = [f"Soup {k}\nIngredients\n{k} carrots\nMethod\nBoil {k} minutes" for k in range(6)]
    assert texts_of(spark, [page.format(k) for k in range(6)]) == wanted


def test_templates_do_not_grow_with_the_pages():
    def template(pages):
        known = None
        for k in range(pages):
            blocks = "".join(f"<div id='b{k}-{j}' class='post-{k}{j}'><p>Text {k} {j}</p></div>" for j in range(10))
            html = f"<div class=top>Welcome</div>{blocks}"
            page = skeleton(read_page(html), zlib.crc32(html.encode()))
            known = merge(known, page) or known if known else page
        return known

    few, many = template(50), template(1000)
    assert len(many.packed()) == len(few.packed())
    assert len(constant_texts(many)) == 1
