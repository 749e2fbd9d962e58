"""SentencePiece encoding with N-best segmentations, and decoding."""

from __future__ import annotations

import heapq
import math
import re
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow.llm.words import ODD
from meteoflow.llm.workers import frugal

SPACE = "▁"  # how SentencePiece writes a space
_WORD = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")
KEPT_WORDS = 400_000  # segmented words that a task remembers
TOGETHER = 8192  # new words that are segmented at once


class _PieceTable:
    """Ids and log-chances of pieces, found for many hashed strings at once by open addressing."""

    BITS = 20

    def __init__(self, pieces: dict[str, tuple[int, float]]):
        self.key = np.zeros((1 << self.BITS) + 64, np.uint64)
        self.id, self.score = np.full(len(self.key), -1, np.int32), np.full(len(self.key), -np.inf)
        for piece, (id_, score) in pieces.items():
            key = 0
            for character in piece:
                key = (key * ODD + ord(character)) % (1 << 64)
            slot = key * ODD % (1 << 64) >> (64 - self.BITS)
            while self.key[slot]:
                slot += 1
            self.key[slot], self.id[slot], self.score[slot] = key, id_, score

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the strings are pieces, and the slots of these."""
        slot = (keys * np.uint64(ODD) >> np.uint64(64 - self.BITS)).astype(np.int64)
        there = self.key[slot]
        taken = np.flatnonzero((there != keys) & (there != 0))
        while len(taken):
            slot[taken] += 1
            there[taken] = self.key[slot[taken]]
            taken = taken[(there[taken] != keys[taken]) & (there[taken] != 0)]
        hit = np.flatnonzero(there == keys)
        return hit, slot[hit]


@dataclass
class PieceLattice:
    """The pieces of a model with their log-chances, and the searches over a text's lattice of pieces.

    Models of the BPE kind hold ranks in place of log-chances; rank r then counts as a
    chance in proportion to 1 / (r + 10), after Zipf's law, and all chances add up to one.
    Such a model encodes by merging neighbours, so its own encoding, which the library
    gives, needn't be the likeliest segmentation. A character that no piece covers is
    written as its UTF-8 bytes, or as the unknown piece where the model has none, at a
    price below every piece.
    """

    proto: bytes
    model: sentencepiece.SentencePieceProcessor = field(init=False)
    pieces: dict[str, tuple[int, float]] = field(init=False)

    def __post_init__(self) -> None:
        self.model = m = sentencepiece.SentencePieceProcessor(model_proto=self.proto)
        plain = [i for i in range(len(m)) if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))]
        scores = {i: m.get_score(i) for i in plain if m.get_score(i) > -1e6}
        if all(s <= 0 and s == int(s) for s in scores.values()):
            whole = math.log(sum(1 / (10 - s) for s in scores.values())) if scores else 0.0
            scores = {i: -math.log(10 - s) - whole for i, s in scores.items()}
        self.price = min(scores.values(), default=0.0) - 10
        # Pieces that a model all but forbids, such as a lone space, still spell their character.
        scores |= {i: self.price for i in plain if i not in scores and len(m.id_to_piece(i)) == 1}
        self.pieces = {m.id_to_piece(i): (i, s) for i, s in scores.items()}
        self.bytes = {m.id_to_piece(i): i for i in range(len(m)) if m.is_byte(i)}
        for code in range(128 if self.bytes else 0):
            self.pieces.setdefault(chr(code), (self.bytes[f"<0x{code:02X}>"], self.price))
        self.longest = max(map(len, self.pieces), default=1)
        # Words can be segmented one by one if no piece runs from one into the next.
        self.by_word = not any(SPACE in p.lstrip(SPACE) or "\n" in p[1:] or "\n" in p[:-1] for p in self.pieces)
        self.line_end = m.encode("\n")[-1:]
        self.by_word &= m.normalize("\nx") in ("\nx", f"{SPACE}\nx") and m.encode("\n\n")[-2:] == 2 * self.line_end
        self.table = _PieceTable(self.pieces)
        self.forget()

    def edges(self, text: str, end: int) -> Iterator[tuple[int, float]]:
        """Starts and log-chances of the pieces that end before `end`."""
        covered = False
        for start in range(max(0, end - self.longest), end):
            if piece := self.pieces.get(text[start:end]):
                covered |= start == end - 1
                yield start, piece[1]
        if not covered:
            yield end - 1, self.price

    def ids(self, part: str) -> list[int]:
        if part in self.pieces:
            return [self.pieces[part][0]]
        if not self.bytes:
            return [self.model.unk_id()]
        return [self.bytes[f"<0x{b:02X}>"] for b in part.encode()]

    def n_best(self, text: str, n: int) -> list[tuple[float, list[str]]]:
        """The n best segmentations of a text, best first.

        A-star search from the end of the text backwards. What is left of a path is a
        prefix, whose best log-chance the forward (Viterbi) pass knows exactly, so paths come off
        the heap in the order of their totals and none is opened in vain.
        """
        edges: list[list[tuple[int, float]]] = [[]]
        ahead = [0.0]
        for end in range(1, len(text) + 1):
            edges.append([*self.edges(text, end)])
            ahead.append(max(ahead[start] + score for start, score in edges[end]))
        heap, found, serial = [(-ahead[-1], 0, len(text), 0.0, None)], [], 0
        while heap and len(found) < n:
            total, _, end, behind, path = heapq.heappop(heap)
            if end == 0:
                parts = []
                while path:
                    parts.append(path[0])
                    path = path[1]
                found.append((-total, parts))
                continue
            for start, score in edges[end]:
                serial += 1
                heapq.heappush(heap, (-(ahead[start] + score + behind), serial, start, behind + score, (text[start:end], path)))
        return found

    def forget(self) -> None:
        self.known: dict[str, int] = {}  # places of the words met so far in the following
        self.spelled: list[bytes] = []
        self.own: list[bytes] = []  # their ids in the model's own encoding
        self.best, self.gap = np.zeros(0), np.zeros(0)

    def learn(self, words: set[str]) -> None:
        """Segment new words: best pieces, their log-chance, and how much worse the second best segmentation is.

        Words of up to 32 characters are searched together, one start and piece length
        at a time for all; longer ones, which are rare, one by one.
        """
        low = 0
        for width in (8, 16, 32):
            some = sorted((w for w in words if low < len(w) <= width), key=len, reverse=True)
            for k in range(0, len(some), TOGETHER):
                self._learn_short(some[k : k + TOGETHER], width)
            low = width
        for word in words:
            if len(word) > low:
                (best, parts), *other = self.n_best(word, 2)
                self._keep([word], [self._bytes(parts)], np.array([best]), np.array([best - other[0][0] if other else math.inf]))

    def _keep(self, words: list[str], spelled: list[bytes], best: np.ndarray, gap: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.spelled), len(self.spelled) + len(words))))
        self.spelled += spelled
        if self.by_word:
            self.own += self._merged(words)
        self.best, self.gap = np.concatenate([self.best, best]), np.concatenate([self.gap, gap])

    def _merged(self, words: list[str]) -> list[bytes]:
        """The model's own ids of each word, encoded as one text with a line end before every word."""
        ids = np.array(self.model.encode("\n" + "\n".join(w for w in words if w != "\n").replace(SPACE, " ")), np.int32)
        cuts = (4 * np.append(np.flatnonzero(ids == self.line_end[0]), len(ids))).tolist()
        flat, found = ids.tobytes(), zip(cuts, cuts[1:])
        line_end = np.array(self.line_end, np.int32).tobytes()
        return [line_end if w == "\n" else flat[low + 4 : high] for w in words for low, high in [(0, 0) if w == "\n" else next(found)]]

    def _bytes(self, parts: list[str]) -> bytes:
        return np.array([i for part in parts for i in self.ids(part)], np.int32).tobytes()

    def _learn_short(self, words: list[str], width: int) -> None:
        codes = np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width).T.astype(np.uint64)
        lengths = np.array([*map(len, words)])
        best, second = np.full((2, width + 1, len(words)), -np.inf)
        back, piece = np.zeros((2, width + 1, len(words)), np.int32)
        best[0] = 0
        reach = [int((lengths >= end).sum()) for end in range(width + 1)]  # words come longest first
        for start in range(width):
            hashes = np.zeros(reach[start + 1], np.uint64)
            for end in range(start + 1, min(width, start + self.longest) + 1):
                n = reach[end]
                if not n:
                    break
                hashes = hashes[:n] * np.uint64(ODD) + codes[end - 1, :n]
                on, slot = self.table.find(hashes)
                score, at = self.table.score[slot], self.table.id[slot]
                if end == start + 1 and len(on) < n:  # characters without a piece
                    score, at = (np.concatenate([x, np.full(n - len(on), fill, x.dtype)]) for x, fill in ((score, self.price), (at, -1)))
                    on = np.concatenate([on, np.setdiff1d(np.arange(n), on, assume_unique=True)])
                total, old = best[start, on] + score, best[end, on]
                second[end, on] = np.maximum(np.maximum(second[end, on], second[start, on] + score), np.minimum(total, old))
                best[end, on] = np.maximum(total, old)
                better = total > old
                back[end, on[better]] = start
                piece[end, on[better]] = at[better]
        column, end, used = np.arange(len(words)), lengths.copy(), np.zeros(len(words), int)
        ids = np.zeros((len(words), width), np.int32)
        uncovered = np.zeros(len(words), bool)
        while (end > 0).any():  # back from the ends of all words at once
            on = end > 0
            used += on
            ids[column[on], width - used[on]] = piece[end[on], column[on]]
            uncovered[on] |= piece[end[on], column[on]] < 0
            end = back[end, column]
        flat = ids.tobytes()
        spelled = [flat[4 * (stop - n) : 4 * stop] for stop, n in zip(range(width, len(flat), width), used.tolist())]
        for k in np.flatnonzero(uncovered):
            spelled[k] = self._bytes(self.n_best(words[k], 1)[0][1])
        top = best[lengths, column]
        self._keep(words, spelled, top, top - second[lengths, column])

    def encode(self, texts: list[str], n: int) -> Iterator[tuple[np.ndarray, np.ndarray, list[dict]]]:
        """Piece ids of each text as the model encodes it, those of its best segmentation, and its n best as changes to that."""
        normal = [self.model.normalize(text) for text in texts]
        split = [_WORD.findall(text) if self.by_word else [text] * bool(text) for text in normal]
        if len(self.known) > KEPT_WORDS:
            self.forget()
        self.learn(set(chain.from_iterable(split)).difference(self.known))
        for text, words in zip(texts, split):
            found = [*map(self.known.__getitem__, words)]
            own = b"".join(map(self.own.__getitem__, found)) if self.by_word else array("i", self.model.encode(text)).tobytes()
            yield np.frombuffer(own, np.int32), *self._ranked(words, found, n)

    def _ranked(self, words: list[str], places: list[int], n: int) -> tuple[np.ndarray, list[dict]]:
        """The n best segmentations of a text, whose words have been segmented.

        Only the n - 1 words whose second choice costs least can differ in the n best:
        any other change costs as much as each of theirs alone. The search runs over
        these words' lattice, with a line end between any two, which no piece crosses.
        """
        ids = np.frombuffer(b"".join(map(self.spelled.__getitem__, places)), np.int32)
        found = np.array(places, np.int64)
        total, gaps = float(self.best[found].sum()), self.gap[found]
        open_ = np.sort(np.argpartition(gaps, n - 2)[: n - 1]) if 1 < n <= len(gaps) else np.arange(len(gaps) if n > 1 else 0)
        chosen = [words[k] for k in open_]
        base = sum(self.best[found[k]] for k in open_) + max(len(chosen) - 1, 0) * self.pieces.get("\n", (0, self.price))[1]
        starts = np.cumsum([0, *(len(word) + 1 for word in chosen)])
        ranked = []
        for score, parts in self.n_best("\n".join(chosen), n) if chosen else [(0.0, [])]:
            cuts = np.cumsum([0, *map(len, parts)])
            changes = []
            for k, at in enumerate(open_):
                own = parts[np.searchsorted(cuts, starts[k]) : np.searchsorted(cuts, starts[k + 1] - 1)]
                if (spelled := self._bytes(own)) != self.spelled[found[at]]:
                    changes.append({"word": int(at), "ids": np.frombuffer(spelled, np.int32)})
            ranked.append({"score": total - base + score, "changes": changes})
        return ids, ranked


_lattices: dict[int, PieceLattice] = {}


def _lattice(proto: bytes) -> PieceLattice:
    """One lattice for each model and Python worker."""
    if hash(proto) not in _lattices:
        _lattices[hash(proto)] = PieceLattice(proto)
    return _lattices[hash(proto)]


def _lists(parts: Sequence[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, parts)]), pa.int32()), pa.array(np.concatenate(parts)))


RANKED = "array<struct<score: double, changes: array<struct<word: int, ids: array<int>>>>>"


def encode_pieces(docs: DataFrame, model_file: str, n: int = 3) -> DataFrame:
    """(doc_id, ids, best, n_best) for every row of `docs`: the model's ids of the whole text, and its n best segmentations.

    `ids` is what the SentencePiece library itself gives. `best` is the likeliest
    segmentation. Each entry of `n_best`, likeliest first, has its log-chance and the words
    whose pieces differ from `best`; words count from zero and begin at each run of spaces
    and around line ends. Texts with fewer segmentations list them all. Null and empty texts have no pieces. Rows with a
    null or repeated doc_id are encoded like any other. The model file is read once, by
    the program that calls this.
    """
    with open(model_file, "rb") as file:
        proto = docs.sparkSession.sparkContext.broadcast(file.read())
    ranked_type = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(pa.struct([("word", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(proto.value)
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                own, best, ranked = zip(*lattice.encode([text or "" for text in part.column(1).to_pylist()], n))
                columns = [part.column(0), _lists(own), _lists(best), pa.array(ranked, ranked_type)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "best", "n_best"])
        lattice.forget()  # the worker may go on with other tasks

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(frugal(run), f"doc_id long, ids array<int>, best array<int>, n_best {RANKED}")


def decode_pieces(encoded: DataFrame, model_file: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """`encoded` with the text that the pieces in column `ids` spell; null for null."""
    with open(model_file, "rb") as file:
        proto = encoded.sparkSession.sparkContext.broadcast(file.read())
    at = encoded.columns.index(ids)
    kept = [k for k, c in enumerate(encoded.columns) if c != text]
    schema = T.StructType([*[encoded.schema[k] for k in kept], T.StructField(text, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _lattice(proto.value).model
        for batch in batches:
            texts = [None if x is None else model.decode(x) for x in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*[batch.column(k) for k in kept], pa.array(texts, pa.string())], names=schema.names)

    return encoded.mapInArrow(frugal(run), schema)
