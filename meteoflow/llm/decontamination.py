"""Removal of benchmark passages from training documents, searched in an FM-index of each shard of text.

Texts are compared as words: runs of digits, letters and characters beyond ASCII, with
A-Z in lower case. A phrase is `window` consecutive words of a benchmark item, or all
words of a shorter item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow.llm.words import Words, word_hashes, word_slices
from meteoflow.sinks.work import stage

SHARD = 1 << 19  # words that are indexed together
SAMPLE = 8  # one in so many places of a shard is stored; the others are reached by steps back
BLOCK = 1 << 18  # pairs of phrase and item that are searched in one pass over the documents

_codes = np.arange(256, dtype=np.uint8)
_upper, _lower = (_codes >= 65) & (_codes <= 90), (_codes >= 97) & (_codes <= 122)
_digit = (_codes >= 48) & (_codes <= 57)
LETTERS = np.where(_upper, _codes + 32, np.where(_lower | _digit | (_codes >= 128), _codes, 32)).astype(np.uint8)


def plain_words(texts: pa.Array) -> Iterator[tuple[Words, np.ndarray]]:
    """Lower-cased words of whole texts, some texts at a time, and the bytes at which the texts begin."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, values = texts.buffers()
    data = LETTERS[np.frombuffer(values, np.uint8)] if values else np.zeros(0, np.uint8)
    begins = np.frombuffer(offsets, np.int64)[texts.offset :]
    for words in word_slices(pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, pa.py_buffer(data)], offset=texts.offset)):
        yield words, begins[words.rows] - begins[words.rows.start]


class BitRanks:
    """A row of bits that tells how many ones stand before any place."""

    def __init__(self, bits: np.ndarray) -> None:
        room = np.zeros((len(bits) // 64 + 1) * 64, bool)
        room[: len(bits)] = bits
        self.words = np.packbits(room, bitorder="little").view(np.uint64)
        self.before = np.cumsum(np.concatenate([[0], np.bitwise_count(self.words[:-1])]), dtype=np.int64)

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def has(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1


class WaveletTree:
    """A sequence of codes as one row of bits for each binary digit, which ranks any code at any place."""

    def __init__(self, codes: np.ndarray, highest: int) -> None:
        self.digits: list[tuple[int, int, BitRanks]] = []
        for digit in reversed(range(max(1, highest.bit_length()))):
            ones = (codes >> digit) & 1 == 1
            self.digits.append((digit, int(len(codes) - ones.sum()), BitRanks(ones)))
            codes = np.concatenate([codes[~ones], codes[ones]])

    def sorted_place(self, code: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the part before `at` ends among equal codes once all codes are sorted digit by digit."""
        for digit, zeros, bits in self.digits:
            ones = bits.ones(at)
            at = np.where((code >> digit) & 1 == 1, zeros + ones, at - ones)
        return at

    def follow(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The codes at some places, and where these places go in the same sorting."""
        code = np.zeros(len(at), np.int64)
        for digit, zeros, bits in self.digits:
            one, ones = bits.has(at), bits.ones(at)
            at = np.where(one, zeros + ones, at - ones)
            code |= one.astype(np.int64) << digit
        return code, at


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by doubling the sorted length of those still tied.

    Zeros end a run of words: each is a mark of its own, smaller than all codes and than
    later zeros. The text is at most 2**20 long and its last code is a zero.
    """
    n, marks = len(text), text == 0
    rank = np.where(marks, np.cumsum(marks) - 1, marks.sum() + text.astype(np.int64)).astype(np.uint64)
    order, todo, slots, length = np.zeros(n, np.int64), np.arange(n), np.arange(n), 1
    while len(todo):
        after = rank[np.minimum(todo + length, n - 1)]
        if length == 1:
            after = np.where(marks, np.uint64(0), after)
        key = np.sort(rank[todo] << np.uint64(42) | after << np.uint64(20) | todo.astype(np.uint64))
        todo = (key & np.uint64((1 << 20) - 1)).astype(np.int64)
        order[slots] = todo
        new = np.ones(len(key) + 1, bool)
        new[1:-1] = (key[1:] ^ key[:-1]) >> np.uint64(20) != 0
        first = np.maximum.accumulate(np.where(new[:-1], np.arange(len(key)), 0))
        rank[todo] = slots[first].astype(np.uint64)
        tied = ~(new[:-1] & new[1:])
        todo, slots, length = todo[tied], slots[tied], 2 * length
    return order


class FMIndex:
    """Backward search in a sequence of codes 1 to `highest`, in which zeros part runs that no phrase may cross."""

    def __init__(self, text: np.ndarray, highest: int) -> None:
        order = suffix_order(text)
        self.tree = WaveletTree(np.where(order > 0, text[order - 1], 0), highest)
        self.begins = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=highest + 1))])
        codes = np.arange(highest + 1)
        self.shift = self.begins[:-1] - self.tree.sorted_place(codes, np.zeros(highest + 1, np.int64))
        kept = (order % SAMPLE == 0) | (text[order - 1] == 0)
        self.kept, self.places = BitRanks(kept), order[kept]

    def count(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each phrase, a row of codes with zeros before a short one, the range of suffixes that begin with it."""
        last = phrases[:, -1]
        low, high = self.begins[last].copy(), self.begins[last + 1].copy()
        some = np.flatnonzero(low < high)
        for k in reversed(range(phrases.shape[1] - 1)):
            some = some[phrases[some, k] > 0]
            code = phrases[some, k]
            for edge in (low, high):
                edge[some] = self.shift[code] + self.tree.sorted_place(code, edge[some])
            some = some[low[some] < high[some]]
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Places in the text where the given suffixes begin: steps back lead to a stored place."""
        found, todo, steps = np.zeros(len(rows), np.int64), np.arange(len(rows)), 0
        while len(todo):
            here = self.kept.has(rows)
            found[todo[here]] = self.places[self.kept.ones(rows[here])] + steps
            todo, rows, steps = todo[~here], rows[~here], steps + 1
            code, at = self.tree.follow(rows)
            rows = self.shift[code] + at
        return found


@dataclass
class Phrases:
    """Distinct phrases of one block as codes into its sorted vocabulary, and the items of each."""

    vocabulary: np.ndarray
    codes: np.ndarray
    items: pa.Array  # sorted names
    item: np.ndarray  # items of all phrases, one after the other
    ends: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, window: int) -> Phrases:
        names = rows.column("item").unique().sort()
        item = pc.index_in(rows.column("item"), names).to_numpy()
        hashes = np.frombuffer(b"".join(x.rjust(8 * window, b"\0") for x in rows.column("phrase").to_pylist()), np.uint64).reshape(-1, window)
        vocabulary = np.unique(hashes[hashes > 0])
        codes = np.where(hashes > 0, np.searchsorted(vocabulary, hashes) + 1, 0)
        codes, phrase = np.unique(codes, axis=0, return_inverse=True)
        order = np.argsort(phrase.ravel(), kind="stable")
        return cls(vocabulary, codes, names, item[order], np.cumsum(np.bincount(phrase.ravel(), minlength=len(codes))))

    def search(self, hashes: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first word, length, phrase) of every occurrence within the texts, whose words begin at `of`."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        code = np.where(self.vocabulary[at] == hashes, at + 1, 0)
        first = np.ones(len(code), bool)
        first[1:] = code[:-1] == 0
        first[of[:-1][of[:-1] < len(code)]] = True
        known = np.flatnonzero(code)
        runs = np.cumsum(first[known])
        text = np.zeros(len(known) + (runs[-1] if len(known) else 0) + 1, np.int64)  # a zero before each run and at the end
        word = np.zeros(len(text), np.int64)
        slot = np.arange(len(known)) + runs
        text[slot], word[slot] = code[known], known
        found = []
        for low in range(0, len(text), SHARD):  # a phrase across the border lies whole in the shard before it
            part = np.append(text[low : low + SHARD + self.codes.shape[1] - 1], 0)
            index = FMIndex(part, len(self.vocabulary))
            begin, end = index.count(self.codes)
            times = np.maximum(end - begin, 0)
            phrase = np.repeat(np.arange(len(times)), times)
            rows = np.arange(len(phrase)) + np.repeat(begin - np.cumsum(times) + times, times)
            found.append((word[low + index.locate(rows)], phrase))
        place, phrase = (np.concatenate(x) for x in zip(*found))
        return place, (self.codes[phrase] > 0).sum(axis=1), phrase


def phrases_of(benchmark: DataFrame, window: int) -> DataFrame:
    """(item, phrase) of every phrase, as the hashes of its words; items without a word or a name have none."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, _ in plain_words(batch.column(1)):
                hashes, items, phrases = word_hashes(words), [], []
                for item, low, high in zip(batch.column(0)[words.rows.start : words.rows.stop].to_pylist(), words.of, words.of[1:]):
                    for k in range(low, max(low + 1, high - window + 1) if high > low else low):
                        items.append(item)
                        phrases.append(hashes[k : min(k + window, high)].tobytes())
                yield pa.RecordBatch.from_arrays([pa.array(items, pa.string()), pa.array(phrases, pa.binary())], names=["item", "phrase"])

    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("item_id IS NOT NULL AND text IS NOT NULL")
    return rows.mapInArrow(cut, "item string, phrase binary").distinct()


SPANS = "array<struct<first: long, last: long, start: long, end: long>>"


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Mark in each of `docs` (doc_id, text) the words that lie in a phrase of `benchmark` (item_id, text).

    Returns (doc_id, text, n_words, items, spans) for every row of `docs`: `items` are the
    sorted item_ids with a phrase in the text, `spans` the merged passages to remove, with
    their first and last word (from 0) and their characters from `start` up to `end`. A null
    or empty text has no words, a null doc_id is kept, and repeated rows are treated alike.
    Benchmark rows without an item_id or without a word are passed over.

    Every task indexes its texts shard by shard and searches all phrases in each index. A
    benchmark with very many phrases is searched in blocks, one pass over the texts each,
    so that what is sent to the tasks has a fixed bound.
    """
    phrases = stage(phrases_of(benchmark, window), "phrases")
    blocks = max(1, math.ceil(phrases.count() / BLOCK))
    found = docs.select(
        "doc_id", F.col("text").cast("string").alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<string>").alias("items"), F.array().cast(SPANS).alias("spans"),
    )
    for block in range(blocks):
        if block:
            found = stage(found, "passages")
        some = phrases.where(F.pmod(F.xxhash64("item", "phrase"), F.lit(blocks)) == block)
        found = _marked(found, some.toArrow(), window)
    return found


def _marked(docs: DataFrame, rows: pa.Table, window: int) -> DataFrame:
    """`docs` with the passages and items of one block of phrases added."""
    block = docs.sparkSession.sparkContext.broadcast(Phrases.of(rows, window) if len(rows) else None)
    schema = T.StructType([*docs.schema, T.StructField("more", T.ArrayType(T.StringType()))])
    span = pa.struct([(name, pa.int64()) for name in ("first", "last", "start", "end")])

    def shards(texts: pa.Array) -> Iterator[list[tuple[Words, np.ndarray]]]:
        some, size = [], 0
        for words, begins in plain_words(texts):
            some.append((words, begins))
            size += len(words.start)
            if size >= SHARD:
                yield some
                some, size = [], 0
        if some:
            yield some

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = block.value
        for batch in batches:
            for shard in shards(batch.column(1)):
                part = batch.slice(shard[0][0].rows.start, shard[-1][0].rows.stop - shard[0][0].rows.start)
                sizes = np.concatenate([np.diff(words.of) for words, _ in shard])
                of = np.concatenate([[0], np.cumsum(sizes)])
                change = np.zeros(of[-1] + 1, np.int64)
                items = pa.ListArray.from_arrays(np.zeros(len(part) + 1, np.int32), pa.array([], pa.string()))
                if phrases and of[-1]:
                    place, length, phrase = phrases.search(np.concatenate([word_hashes(words) for words, _ in shard]), of)
                    change += np.bincount(place, minlength=len(change)) - np.bincount(place + length, minlength=len(change))
                    items = _items(phrases, np.searchsorted(of, place, "right") - 1, phrase, len(part))
                before = part.column(4)
                earlier, row = before.flatten(), np.repeat(np.arange(len(part)), before.value_lengths().to_numpy())
                np.add.at(change, of[row] + earlier.field("first").to_numpy(), 1)
                np.add.at(change, of[row] + earlier.field("last").to_numpy() + 1, -1)
                spans = _spans(shard, np.cumsum(change[:-1]) > 0, of)
                ends = np.searchsorted(spans[0], of)
                text = np.searchsorted(of, spans[0], "right") - 1
                columns = [spans[0] - of[text], spans[1] - of[text], *spans[2:]]
                merged = pa.ListArray.from_arrays(ends.astype(np.int32), pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=[*span]))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(sizes), part.column(3), merged, items], names=schema.names)

    marked = docs.mapInArrow(mark, schema)
    return marked.withColumn("items", F.array_sort(F.array_union("items", "more"))).drop("more")


def _items(phrases: Phrases, text: np.ndarray, phrase: np.ndarray, texts: int) -> pa.ListArray:
    """The distinct items of the phrases found in each text."""
    pairs = np.unique(text * len(phrases.ends) + phrase)
    text, phrase = np.divmod(pairs, len(phrases.ends))
    begin = np.concatenate([[0], phrases.ends])[phrase]
    times = phrases.ends[phrase] - begin
    each = np.arange(times.sum()) + np.repeat(begin - np.cumsum(times) + times, times)
    pairs = np.unique(np.repeat(text, times) * len(phrases.items) + phrases.item[each])
    text, item = np.divmod(pairs, len(phrases.items))
    ends = np.searchsorted(text, np.arange(texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(ends, phrases.items.take(pa.array(item)))


def _spans(shard: list[tuple[Words, np.ndarray]], hit: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, ...]:
    """First and last word of each run of hit words within one text, and its characters' range in that text."""
    edge = np.zeros(len(hit) + 1, bool)
    edge[of] = True
    first = np.flatnonzero(hit & (edge[:-1] | ~np.concatenate([[False], hit[:-1]])))
    last = np.flatnonzero(hit & (edge[1:] | ~np.concatenate([hit[1:], [False]])))
    start, end, low, k = np.zeros(len(first), np.int64), np.zeros(len(first), np.int64), 0, 0
    for words, begins in shard:
        n = int(np.searchsorted(first, low + len(words.start)))
        if n > k:
            characters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
            a, b = words.start[first[k:n] - low], words.end[last[k:n] - low]
            text = np.searchsorted(words.of, first[k:n] - low, "right") - 1
            origin = characters[begins[text]]
            start[k:n], end[k:n] = characters[a] - origin, characters[b] - origin
        low, k = low + len(words.start), n
    return first, last, start, end


def hit_words() -> Column:
    """How many words of a document lie in its passages."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def without_passages(found: DataFrame) -> DataFrame:
    """`found` with the passages cut out of `text`; what stood around them stays as it was."""
    ends = F.concat(F.array(F.lit(0).cast("long")), F.transform("spans", lambda s: s["end"]))
    starts = F.concat(F.transform("spans", lambda s: s["start"]), F.array(F.length("text").cast("long")))
    kept = F.zip_with(ends, starts, lambda a, b: F.substring(F.col("text"), (a + 1).cast("int"), (b - a).cast("int")))
    return found.withColumn("text", F.when(F.size("spans") > 0, F.array_join(kept, "")).otherwise(F.col("text")))
