"""Repair of conversations whose turns are out of order, empty, repeated or cut off.

A repaired conversation is an optional system turn followed by pairs of a user's and an
assistant's turn. Edits have prices, and the cheapest repair is chosen:

* K keeps a turn, for nothing;
* R gives a turn the role user or assistant, for 2;
* D deletes a turn, for 3; turns that are blank or repeat an earlier one must go;
* I inserts an empty turn of the user or assistant, for 2.

A turn that ends without a full stop, question or exclamation mark is truncated; it costs
1 more unless deleted. Of equally cheap repairs, the one whose letters come first in
ASCII order is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow.sinks.work import stage

WHITE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
GONE = "-"  # signature of a turn that must go; others are the role's initial, in upper case for truncated turns
# What may have been written so far: nothing, a system turn, a user's turn, whole pairs. The next role after each:
START, SYSTEM, USER, PAIR = range(4)
NEXT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", PAIR), PAIR: ("user", USER)}

Costs = list[tuple[int, str, int]]  # for each state: the cost to go, the first edit, and the state after it


def _with_inserts(plain: Costs) -> Costs:
    """Allow new turns before the next given one; after two of them the state repeats."""
    best = list(plain)
    for _ in range(2):
        best = [min(best[s], (INSERT + best[NEXT[s][1]][0], "I", NEXT[s][1])) for s in range(4)]
    return best


END = _with_inserts([(0, "", START), (1 << 60, "", SYSTEM), (1 << 60, "", USER), (0, "", PAIR)])


def costs_before(sign: str, after: Costs) -> Costs:
    """Costs to go from a turn on, given those from the next turn on.

    Each state offers at most one edit of each letter, so of equally cheap ones the
    letter alone decides which repair comes first.
    """
    found = []
    for state in range(4):
        edits = [(DELETE + after[state][0], "D", state)]
        if sign != GONE:
            role, then = NEXT[state]
            price = TRUNCATED * sign.isupper()
            edits.append((REROLE + price + after[then][0], "R", then))
            if sign.lower() == role[0]:
                edits.append((KEEP + price + after[then][0], "K", then))
            elif sign.lower() == "s" and state == START:
                edits.append((KEEP + price + after[SYSTEM][0], "K", SYSTEM))
        found.append(min(edits))
    return _with_inserts(found)


def repairs(ended: Iterator[str]) -> Iterator[tuple[int, str, list[dict]]]:
    """Cost, edits and remaining turns for each signature, given from its last turn backwards.

    The signatures form an automaton that shares endings: a node stands for an ending,
    and its costs to go are the same for every conversation that ends so. Signatures come
    in order, so all that share a node follow each other. Each node is then worked out
    once, and only the nodes of one signature are held.
    """
    nodes, last, result = [END], None, None
    for signature in ended:
        if signature != last:
            shared = 0
            for a, b in zip(last or "", signature):
                if a != b:
                    break
                shared += 1
            del nodes[shared + 1 :]
            for sign in signature[shared:]:
                nodes.append(costs_before(sign, nodes[-1]))
            last, result = signature, _repair(nodes)
        yield result


def _repair(nodes: list[Costs]) -> tuple[int, str, list[dict]]:
    at, state, edits, turns = len(nodes) - 1, START, [], []
    cost = nodes[at][state][0]
    while edit := nodes[at][state][1]:
        then = nodes[at][state][2]
        if edit != "D":
            given = None if edit == "I" else len(nodes) - at
            turns.append({"given": given, "role": None if edit == "K" else NEXT[state][0]})
        edits.append(edit)
        at, state = at - (edit != "I"), then
    return cost, "".join(edits), turns


def _numbered(turns: DataFrame) -> DataFrame:
    """One narrow row for each turn: its number in the conversation, a digest of role and text, and its faults."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    end = F.right(F.rtrim(text, F.lit(WHITE)), F.lit(1))
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.md5(F.concat(F.length(role), F.lit(":"), role, text)).alias("digest"),
        F.substring(role, 1, 1).alias("initial"), (end == "").alias("blank"), (~end.isin(".", "!", "?")).alias("truncated"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "digest")
    rows = rows.withColumns({"given": F.row_number().over(order), "before": F.lag("initial").over(order), "turn_before": F.lag("turn").over(order)})
    repeated = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy("given")) > 1
    fault = F.when(F.col("blank"), "blank").when(repeated, "duplicate").when(F.col("truncated"), "truncated")
    return rows.select("conv_id", "given", "turn", "turn_before", "digest", "initial", "before", fault.alias("fault"))


def _report(numbered: DataFrame) -> DataFrame:
    """Counts of each conversation, and its signature from the last turn backwards."""
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    sign = F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    count = lambda condition, name: F.count_if(condition).alias(name)
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))
    pair = F.concat("before", "initial")
    signs = F.transform(F.array_sort(F.collect_list(F.struct(-F.col("given"), sign.alias("sign")))), lambda s: s["sign"])
    return numbered.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if(new_turn), F.lit(0)).cast("long").alias("gaps"),
        *(count(F.col("fault") == fault, fault) for fault in ("blank", "duplicate", "truncated")),
        count(F.col("before").isNotNull() & ~pair.isin("su", "ua", "au"), "illegal"),
        F.array_join(signs, "").alias("ended"),
    )


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the faults of every conversation (conv_id, turn, role, text) and its cheapest repair.

    Returns two tables:

    * a report with one row for each conversation: conv_id, gaps (turn numbers missing
      between the first and the last), blank, duplicate, truncated (turns by their first
      fault), illegal (neighbours whose roles can't follow each other), cost and audit,
      the letters of the edits in order;
    * the repaired turns: conv_id, position (from 1), role and text.

    Turns are taken in order of their number, nulls first; those that share a number come
    in a fixed but arbitrary order. A null role or text counts as one space. Rows with a
    null conv_id form one conversation. A conversation of which nothing is left has no
    repaired turns.

    Ordering a conversation takes a narrow row for each turn; its texts stay spread over
    all tasks.
    """
    numbered = stage(_numbered(turns), "turns")
    report = stage(_report(numbered), "signatures")
    schema = report.drop("ended").schema.add("cost", "long").add("audit", "string")
    schema = schema.add("turns", T.ArrayType(T.StructType().add("given", "integer").add("role", "string")))
    turn_type = pa.list_(pa.struct([("given", pa.int32()), ("role", pa.string())]))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def ended() -> Iterator[str]:
            for batch in batches:
                waiting.append(batch)
                yield from batch.column(batch.num_columns - 1).to_pylist()

        solved = []
        for found in repairs(ended()):
            solved.append(found)
            if len(solved) == len(waiting[-1]):
                *columns, _ = waiting.pop().columns
                cost, audit, left = zip(*solved)
                yield pa.RecordBatch.from_arrays([*columns, pa.array(cost, pa.int64()), pa.array(audit), pa.array(left, turn_type)], names=schema.names)
                solved = []

    # Conversations with one ending meet in one task; an ending that very many share is dealt further by their ids.
    dealt = report.repartitionByRange(F.substring("ended", 1, 100), "conv_id").sortWithinPartitions("ended")
    solved = stage(dealt.mapInArrow(solve, schema), "repairs")

    left = solved.select(F.col("conv_id").alias("of"), F.posexplode("turns").alias("position", "left"))
    left = left.select("of", (F.col("position") + 1).cast("long").alias("position"), "left.given", F.col("left.role").alias("new_role"))
    given = numbered.select("conv_id", F.col("given").alias("number"), "digest")
    left = left.join(given, F.col("of").eqNullSafe(F.col("conv_id")) & (F.col("given") == F.col("number")), "left").drop("conv_id")
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    said = turns.select("conv_id", role.alias("role"), text.alias("text"), F.md5(F.concat(F.length(role), F.lit(":"), role, text)).alias("said"))
    said = said.dropDuplicates(["conv_id", "said"])
    left = left.join(said, F.col("of").eqNullSafe(F.col("conv_id")) & (F.col("digest") == F.col("said")), "left")
    repaired = left.select(F.col("of").alias("conv_id"), "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return solved.drop("turns"), repaired


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines in order of `position`.

    The turns stream through the digest, so that a conversation of any length takes little memory.
    """
    schema = turns.select("conv_id").schema.add("sha256", "string")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, running = None, None
        for batch in batches:
            ids, digests = [], []
            for conv_id, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if running is None or conv_id != now:
                    if running:
                        ids.append(now)
                        digests.append(running.hexdigest())
                    now, running = conv_id, hashlib.sha256(line.encode())
                else:
                    running.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.column(0).type), pa.array(digests, pa.string())], names=schema.names)
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([now], batch.column(0).type), pa.array([running.hexdigest()])], names=schema.names)

    lines = turns.select("conv_id", F.concat("role", F.lit(":"), "text").alias("line"), "position")
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(digest, schema)
