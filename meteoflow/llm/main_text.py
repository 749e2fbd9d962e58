"""Main text of web pages: a template learnt for each host, and what a page's own markup says."""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.sinks.work import stage

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
NEVER = frozenset("script style template noscript head title nav footer aside form button select textarea input iframe object svg canvas dialog menu".split())
UNREAD = frozenset({"script", "style"})
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Words in class, id or role that name page furniture.
NAMES = (
    r"ads?|adverts?|advertisement|advertising|sponsor(?:ed)?|promo|banner|cookies?|consent|notices?|alert|popup|modal|"
    r"menu|nav|navbar|navigation|breadcrumbs?|sidebar|side|widget|footer|comments?|replies|respond|discussion|"
    r"related|recommended|share|sharing|social|newsletter|subscribe|signup|login|search|contentinfo|complementary"
)
# The header of a page is furniture, that of an article is part of it.
FURNITURE = re.compile(rf"(?:^|[\s_-])(?:{NAMES}|masthead|(?<!entry.)(?<!post.)(?<!article.)header)(?:$|[\s_-])", re.I)
FURNITURE_WITHIN = re.compile(rf"(?:^|[\s_-])(?:{NAMES})(?:$|[\s_-])", re.I)
# Start tags that end an open element of the same kind.
CLOSES = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
MARKS = frozenset({"article", "main"})
NO_DIGITS = str.maketrans("", "", "0123456789")
SEEN = 3  # different pages that must agree before a text counts as part of a host's template
RARE = 64  # a block that fewer than one in so many pages have is forgotten as the template grows


@dataclass(eq=False)
class Element:
    """A node of a page's tree: a checksum of the kinds (tag and class) of the blocks down to it, its texts, and its children.

    `named` says that only its names or its being a form make it furniture, which may be
    wrong for an element around the whole page.
    """

    path: int
    tag: str
    furniture: bool = False
    named: bool = False
    parts: list[Element | str] = field(default_factory=list)


class _Reader(HTMLParser):
    """Builds the tree; block elements end an open paragraph, and unclosed elements end with their parent."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element(0, "")
        self.open = [self.root]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        ends = CLOSES.get(tag, set()) | ({"p"} if tag not in INLINE and tag not in VOID else set())
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in ends:
                del self.open[k:]
                break
            if self.open[k].tag not in INLINE:
                break
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        hidden = any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)
        within = any(e.tag in MARKS for e in self.open)
        path = self.open[-1].path
        if tag not in INLINE:  # ids and numbers differ from page to page
            kind = " ".join(v or "" for k, v in attrs if k in ("class", "role")).translate(NO_DIGITS)
            path = zlib.crc32(f"{tag}.{kind}".encode("utf-8", "replace"), path)
        sure = (tag in NEVER and tag != "form") or (tag == "header" and not within) or hidden
        named = tag == "form" or bool(names and (FURNITURE_WITHIN if within else FURNITURE).search(names))
        node = Element(path, tag, sure or (named and tag not in ("html", "body")), named and not sure)
        self.open[-1].parts.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                del self.open[k:]
                return

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Read ``<![...>`` as a comment, as browsers do."""
        return self.parse_bogus_comment(i)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag not in UNREAD:
            self.open[-1].parts.append(data)


def read_page(html: str | None) -> Element:
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    _unwrap(reader.root)
    return reader.root


def _unwrap(root: Element) -> None:
    """Don't take an element around the page's content for furniture because of its name.

    Such a wrapper holds more than half of the text and the page's first main heading,
    article or main part; on a page without any of these, nine tenths of the text.
    """
    wrappers: list[list] = []  # element, and what was read before and up to its end: characters, marks
    characters, marks = 0, 0
    todo: list = [root]
    while todo:
        node = todo.pop()
        if isinstance(node, str):
            characters += len(node)
        elif isinstance(node, list):
            node += [characters, marks]
        else:
            if node.named and node.furniture:
                wrappers.append([node, characters, marks])
                todo.append(wrappers[-1])
            marks += node.tag == "h1" or node.tag in MARKS
            todo.extend(reversed(node.parts))
    for node, before, marks_before, after, marks_after in wrappers:
        share = (after - before) / max(characters, 1)
        if share > (0.5 if marks else 0.9) and (not marks or marks_before == 0 < marks_after):
            node.furniture = False


def squeezed(text: str) -> str:
    return " ".join(text.split())


def mark(path: int, text: str) -> int:
    """A checksum of a text and the place it stands in, below 2**63."""
    return (path & 0x7FFFFFFF) << 32 | zlib.crc32(text.encode("utf-8", "replace"))


def lines(node: Element, keep) -> list[tuple[Element, list[tuple[int, str]]]]:
    """The lines of text below a node in page order, each with its block and as parts (mark, text); `keep` tells which elements to enter.

    A line made of inline elements alone, such as a row of links, has a part for each;
    one with words between them is a single part, so that no sentence loses a word.
    """
    found, now, inside = [], [], [node]

    def end() -> None:
        if whole := squeezed("".join(text for _, text in now)):
            path = inside[-1].path
            if len(now) == 1 or any(top is None and not text.isspace() for top, text in now):
                parts = [(mark(path, whole), whole)]
            else:
                texts = ("".join(text for _, text in some) for _, some in groupby(now, key=lambda part: part[0]))
                parts = [(mark(path, squeezed(text)), text) for text in texts]
            found.append((inside[-1], parts))
        now.clear()

    todo: list = [(node, None)]
    while todo:  # pages may be nested deeper than Python's stack
        part, top = todo.pop()
        if part is None:
            end()
            inside.pop()
        elif isinstance(part, str):
            if part:
                now.append((top, part))
        elif part is node or keep(part):
            if part.tag == "br":
                now.append((top, " "))
            elif part.tag in INLINE:
                todo.extend((p, top or part) for p in reversed(part.parts))
            else:
                end()
                inside.append(part)
                todo.append((None, None))
                todo.extend((p, None) for p in reversed(part.parts))
    return found


@dataclass(eq=False)
class Template:
    """A block of a host's template: the marks of the texts that all its pages have there, and the blocks matched so far.

    `examples` holds checksums of up to SEEN different pages with the block, so that
    copies of one page don't make its text a template. `marked` says whether the block
    stands in what pages mark as their article or main part.
    """

    path: int
    marked: bool
    texts: set[int]
    examples: set[int]
    pages: int = 1
    varies: bool = False
    children: list[Template] = field(default_factory=list)

    def packed(self) -> list[list]:
        """This block and all below it, each before its children."""
        flat, todo = [], [self]
        while todo:
            t = todo.pop()
            flat.append([t.path, t.marked, sorted(t.texts), sorted(t.examples), t.pages, t.varies, len(t.children)])
            todo.extend(reversed(t.children))
        return flat

    @staticmethod
    def unpacked(flat: list[list]) -> Template:
        done: list[Template] = []
        for path, marked, texts, examples, pages, varies, size in reversed(flat):
            children = [done.pop() for _ in range(size)]
            done.append(Template(path, marked, set(texts), set(examples), pages, varies, children))
        return done[0]


def skeleton(root: Element, page: int) -> Template:
    """A page, known by its checksum, as a template of its own. Neighbours of one kind become one block with the texts of all."""
    plain = lambda e: not e.furniture
    top = Template(root.path, False, set(), {page})
    made, order, starts = {id(root): top}, [], [root]
    todo = [(p, top) for p in reversed(root.parts)]
    while todo:
        node, above = todo.pop()
        if isinstance(node, str) or (node.tag in NEVER and node.furniture) or node.tag == "br":
            continue
        if node.tag not in INLINE:
            own = Template(node.path, above.marked or node.tag in MARKS, set(), {page})
            made[id(node)] = own
            order.append((above, own))
            if node.furniture:  # may hold the article all the same
                starts.append(node)
            above = own
        todo.extend((p, above) for p in reversed(node.parts))
    for start in starts:
        for block, parts in lines(start, plain):
            own = made[id(block)]
            if not (own.marked and block.tag in HEADINGS):  # articles of a host may share headings
                own.texts.update(m for m, text in parts if not text.isspace())
    for above, own in reversed(order):  # whatever is below a block is complete before it joins its parent
        if above.children and above.children[-1].path == own.path:
            merge(above.children[-1], own, same_page=True)
        else:
            above.children.append(own)
    return top


def merge(into: Template, other: Template, same_page: bool = False) -> None:
    """Align two trees by simple tree matching and merge the second into the first.

    Blocks of two pages keep the texts that both have; neighbours on one page keep those
    of either. Children without a partner stay as they are.
    """
    todo = [(into, other)]
    while todo:
        a, b = todo.pop()
        if same_page:
            a.texts |= b.texts
        else:
            a.varies |= b.varies or a.texts != b.texts
            a.texts &= b.texts
            a.pages += b.pages
            if len(a.examples) < SEEN:
                a.examples = set(sorted(a.examples | b.examples)[:SEEN])
        a.children, pairs = aligned(a.children, b.children)
        todo.extend(pairs)


def forget_rare(template: Template) -> None:
    """Drop blocks that hardly any page has, so that a host's template doesn't grow with its pages."""
    todo = [template]
    while todo:
        node = todo.pop()
        node.children = [c for c in node.children if RARE * c.pages >= template.pages]
        todo.extend(node.children)


def aligned(x: list[Template], y: list[Template]) -> tuple[list[Template], list[tuple[Template, Template]]]:
    """The children of two blocks in one order, and the pairs among them: as many as possible of one kind, in order."""
    low, high = 0, 0
    while low < min(len(x), len(y)) and x[low].path == y[low].path:
        low += 1
    while high < min(len(x), len(y)) - low and x[-1 - high].path == y[-1 - high].path:
        high += 1
    pairs = [*zip(x[:low], y), *zip(x[len(x) - high :], y[len(y) - high :])]
    before, after = x[:low], x[len(x) - high :]
    x, y = x[low : len(x) - high], y[low : len(y) - high]
    if not x or not y:
        return before + x + y + after, pairs
    most = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
    for i in reversed(range(len(x))):
        for j in reversed(range(len(y))):
            most[i][j] = most[i + 1][j + 1] + 1 if x[i].path == y[j].path else max(most[i + 1][j], most[i][j + 1])
    i = j = 0
    while i < len(x) and j < len(y):
        if x[i].path == y[j].path:
            pairs.append((x[i], y[j]))
            before.append(x[i])
            i, j = i + 1, j + 1
        elif most[i + 1][j] >= most[i][j + 1]:
            before.append(x[i])
            i += 1
        else:
            before.append(y[j])
            j += 1
    return before + x[i:] + y[j:] + after, pairs


def constant_texts(template: Template) -> list[int]:
    """Marks of the template's constant texts, if the host's pages differ anywhere at all.

    Inside an article or main part, where a rare heading may well recur, most of the
    host's pages must have the block.
    """
    found, varies, todo = set(), False, [template]
    while todo:
        node = todo.pop()
        varies |= node.varies
        if len(node.examples) >= SEEN and (not node.marked or 2 * node.pages > template.pages):
            found |= node.texts
        todo.extend(node.children)
    return sorted(found) if varies else []


def _marked(root: Element, tag: str) -> list[Element]:
    """The outermost elements of a tag outside of furniture, in page order."""
    found, todo = [], [root]
    while todo:
        node = todo.pop()
        if node.furniture:
            continue
        if node.tag == tag:
            found.append(node)
        else:
            todo.extend(p for p in reversed(node.parts) if isinstance(p, Element))
    return found


def main_text(html: str | None, template: set[int]) -> str:
    """A page's main text, one line for each block.

    It is what the page marks as its article or main part, or else the whole page,
    without what is furniture by its markup and without the texts of its host's
    template, given as their marks.
    """
    root = read_page(html)
    plain = lambda e: not e.furniture
    parts = _marked(root, "article") or _marked(root, "main") or [root]
    kept = ([text for m, text in line if m not in template] for part in parts for _, line in lines(part, plain))
    texts = (squeezed("".join(text)) for text in kept)
    return "\n".join(filter(None, texts))


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, marks): the constant texts of each host's pages (host, html).

    Every task merges its pages' trees host by host, so that a host with very many pages
    reaches the last step as one small tree for each task.
    """

    def induce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Template] = {}
        for batch in batches:
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
                html = html.as_py()
                page = skeleton(read_page(html), zlib.crc32(html.encode("utf-8", "replace")))
                if host in known:
                    merge(known[host], page)
                    if known[host].pages % RARE == 0:
                        forget_rare(known[host])
                else:
                    known[host] = page
        yield pa.RecordBatch.from_arrays(
            [pa.array([*known], pa.string()), pa.array([json.dumps(t.packed()) for t in known.values()], pa.string())], names=["host", "tree"]
        )

    def settle(table: pa.Table) -> pa.Table:
        first, *others = (Template.unpacked(json.loads(tree.as_py())) for tree in table.column("tree"))
        for other in others:
            merge(first, other)
            forget_rare(first)
        return pa.table({"host": table.column("host").slice(0, 1), "marks": pa.array([constant_texts(first)], pa.list_(pa.int64()))})

    trees = pages.where("host IS NOT NULL AND html IS NOT NULL").select("host", "html").mapInArrow(induce, "host string, tree string")
    return trees.groupBy("host").applyInArrow(settle, "host string, marks array<bigint>")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of `pages` (page_id, url, html).

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined by a line end. A null or empty page has an empty text. Pages without
    a url, or whose url names no host, are read without a template. Repeated rows are
    read alike.
    """
    host = F.nullif(F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), host.alias("host"))
    templates = stage(host_templates(pages).where(F.size("marks") > 0), "templates").withColumnRenamed("host", "of_host")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), set(marks.as_py() or ())) for html, marks in zip(batch.column(2), batch.column(3))]
            lengths = pa.array([*map(len, texts)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), lengths], names=["page_id", "url", "text", "n_chars"])

    joined = pages.join(templates, pages.host == templates.of_host, "left").select("page_id", "url", "html", "marks")
    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    return joined.mapInArrow(read, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
