"""SentencePiece segmentations against all segmentations of short texts, and the way back."""

import pytest

from meteoflow.llm.pieces import _WORD, PieceLattice, decode_pieces, encode_pieces
from meteoflow.llm.queries import piece_model

TEXTS = ["hello you", "a b", "the cat é日x", "  x \n\ty", "\U0001F600 ok", "x" * 12]


@pytest.fixture(scope="module")
def lattice():
    with open(piece_model(), "rb") as file:
        return PieceLattice(file.read())


def every_score(lattice, text):
    if not text:
        yield 0.0
    for end in range(1, len(text) + 1):
        piece = lattice.pieces.get(text[:end])
        if piece or end == 1:
            for rest in every_score(lattice, text[end:]):
                yield (piece[1] if piece else lattice.price) + rest


@pytest.mark.parametrize("text", TEXTS)
def test_best_scores_match_all_segmentations(lattice, text):
    ((_, _, ranked),) = lattice.encode([text], 5)
    wanted = sorted(every_score(lattice, lattice.model.normalize(text)), reverse=True)[:5]
    assert [r["score"] for r in ranked] == pytest.approx(wanted)


@pytest.mark.parametrize("text", ["in\nto x y", "a\nb it\nto", "on\n\nto\nday"])
@pytest.mark.parametrize("n", [2, 3, 4])
def test_best_segmentations_of_several_lines(lattice, text, n):
    ((_, _, ranked),) = lattice.encode([text], n)
    normal = lattice.model.normalize(text)
    wanted = sorted(every_score(lattice, normal), reverse=True)[:n]
    assert [r["score"] for r in ranked] == pytest.approx(wanted)
    words = _WORD.findall(normal)
    assert len(words) > n
    for change in (c for r in ranked for c in r["changes"]):
        assert "".join(map(lattice.model.id_to_piece, change["ids"].tolist())) == words[change["word"]]


def test_ids_are_those_of_the_library(spark, data_dir, lattice):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    made_up = [(-1, "\n\n x\n"), (-2, " \u2581 a  b"), (-3, "tab\there"), *((-10 - k, t) for k, t in enumerate(TEXTS))]
    texts = docs.select("doc_id", "text").union(spark.createDataFrame(made_up, "doc_id long, text string"))
    text = {r.doc_id: r.text or "" for r in texts.collect()}
    rows = encode_pieces(texts, piece_model()).collect()
    assert len(rows) == len(text)
    assert [r.doc_id for r in rows if r.ids != lattice.model.encode(text[r.doc_id])] == []
    assert [r.doc_id for r in rows if lattice.model.decode(r.best) != lattice.model.decode(r.ids)] == []


def test_round_trip(spark):
    texts = [*TEXTS, "", None, "A long word: " + "ab" * 5000, "word " * 20000]
    df = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)] + [(None, "again", 2.0)], "doc_id long, text string, ids double")
    back = decode_pieces(encode_pieces(df, piece_model()), piece_model())
    assert {r.doc_id: r.text for r in back.collect()} == {None: "again"} | {i: t or "" for i, t in enumerate(texts)}
    assert encode_pieces(df.limit(0), piece_model()).count() == 0
