"""Conversations as one prefix tree: turns that several begin with are written once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.sinks.work import stage

START, END = "<|im_start|>", "<|im_end|>"
LINE = "<|line|>"  # a line end inside a role
INTERVALS = "array<struct<start: bigint, stop: bigint>>"
BLOCK = 1_024  # characters of the written tree that are looked up together


def escaped(text: Column) -> Column:
    """Text without control strings: `<|` becomes `<\\|`, and what looks so already gets one more backslash."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def chat_tree(turns: DataFrame, loss_role: str = "assistant") -> tuple[DataFrame, DataFrame]:
    """Merge conversations (conv_id, turn, role, text) that share their first turns.

    The first result has a row for each distinct run of first turns, with the formatted
    last turn of the run:

    - node, parent: ids of the run and of the run without its last turn (null at a root)
    - text: the turn as `<|im_start|>role`, a line end, the escaped text, `<|im_end|>`, a line end
    - start: where its first character stands when all nodes are written depth-first
    - position: position id of that character, counted along its own conversation
    - loss_start, loss_length: the part of `text` under the loss mask, counted from 0
    - ancestors: the intervals (start, stop) that it may attend to besides itself; turns
      written one behind the other make up one interval

    The second result is (conv_id, node), the last node of each conversation. Turns are put
    in the order of turn, then role and text; a null text or role is empty. Rows with a
    null conv_id form one conversation.

    Equal conversations are merged first. The others are sorted by the ids of their runs,
    which is depth-first order: each one writes only the turns that it doesn't share with
    the one before it. Nodes so need no copy of the path above them, and a first turn that
    very many conversations share is spread over the sorted ranges.
    """
    role = F.regexp_replace(escaped(F.coalesce("role", F.lit(""))), "\n", LINE)
    body = escaped(F.coalesce("text", F.lit("")))
    turn = F.struct(F.col("turn"), role.alias("role"), body.alias("body"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # One text of "id end" for each turn: appending to an array would copy all of it at every turn.
    size = lambda t: F.length(t.role) + F.length(t.body) + len(START) + len(END) + 2
    newest = lambda marks, part: F.substring_index(F.substring_index(marks, "|", -1), " ", part)
    key = lambda marks, t: F.left(F.sha2(F.concat_ws("\n", newest(marks, 1), t.role, t.body), 256), F.lit(32))  # 128 bits tell runs apart
    step = lambda marks, t: F.concat(marks, F.lit("|"), key(marks, t), F.lit(" "), newest(marks, -1).cast("long") + size(t))
    chats = chats.withColumn("marks", F.split(F.aggregate("turns", F.lit(" 0"), step), r"\|"))
    chats = chats.select(
        "conv_id", "turns", F.expr("transform(slice(marks, 2, size(marks)), x -> substring_index(x, ' ', 1))").alias("path"),
        F.expr("transform(marks, x -> CAST(substring_index(x, ' ', -1) AS BIGINT))").alias("ends"),
    )
    chats = stage(chats.withColumn("last", F.element_at("path", -1)), "chats")

    written = _written(chats.select("last", "path", "turns", "ends").dropDuplicates(["last"]))
    head = F.concat(F.lit(START), F.col("turn.role"), F.lit("\n"))
    own = F.filter(F.array(_interval(F.col("begin"), F.col("start"))), lambda x: x.start < x.stop)
    # Whole paths stay behind here: a row for each turn with the path beside it would grow with the square of the turns.
    new = F.expr("""transform(slice(turns, shared + 1, size(turns)), (turn, i) -> struct(
        path[i + shared] AS node, IF(i + shared > 0, path[greatest(i + shared - 1, 0)], NULL) AS parent, turn,
        begin + ends[i + shared] - ends[shared] AS start, ends[i + shared] AS position))""")
    nodes = written.select("last", "begin", new.alias("new")).join(_shared_intervals(written), "last", "left").select("begin", "above", F.inline("new")).select(
        "node", "parent", F.concat(head, F.col("turn.body"), F.lit(END + "\n")).alias("text"), "start", "position", F.length(head).alias("loss_start"),
        F.when(F.col("turn.role") == loss_role, F.length("turn.body")).otherwise(0).alias("loss_length"), "begin", "above",
    )
    ancestors = F.aggregate(own, F.coalesce("above", F.array().cast(INTERVALS)), _with_interval)
    tree = nodes.withColumn("ancestors", ancestors).drop("begin", "above")
    return stage(tree, "tree"), chats.select("conv_id", F.col("last").alias("node"))


def _interval(start: Column, stop: Column) -> Column:
    return F.struct(start.cast("long").alias("start"), stop.cast("long").alias("stop"))


def _with_interval(found: Column, x: Column) -> Column:
    """Intervals in order and one more behind them, which lengthens the last one if it follows it directly."""
    last = F.try_element_at(found, F.lit(-1))
    longer = F.concat(F.slice(found, 1, F.size(found) - 1), F.array(_interval(last.start, x.stop)))
    return F.when(last.stop == x.start, longer).otherwise(F.concat(found, F.array(x)))


def _written(chats: DataFrame) -> DataFrame:
    """Put distinct conversations (last, path, turns, ends) in depth-first order.

    `ends` says where each turn begins and ends within the conversation. Adds `shared` (how
    many first turns the one before it has written already) and `begin` (where its other
    turns begin when all are written).
    """
    ranged = stage(chats.repartitionByRange("path").withColumn("part", F.spark_partition_id()), "ranged")
    # An id stands for all turns up to it, so equal ids are equal first turns.
    common = lambda path, before: F.size(F.array_intersect(path, before))
    # One row for each partition, here and below: small tables, whatever the number of conversations.
    edges = ranged.groupBy("part").agg(F.min("path").alias("least"), F.max("path").alias("greatest"))
    before = F.lag("greatest").over(Window.orderBy("part"))
    edges = stage(edges.select("part", F.when(before.isNotNull(), common(F.col("least"), before)).otherwise(0).alias("edge")), "edges")
    order = Window.partitionBy("part").orderBy("path")
    before = F.lag("path").over(order)
    new = ranged.withColumn("within", F.when(before.isNotNull(), common(F.col("path"), before))).join(F.broadcast(edges), "part")
    new = new.withColumn("shared", F.coalesce("within", "edge"))
    new = new.withColumn("size", F.element_at("ends", -1) - F.col("ends")[F.col("shared")])
    new = stage(new.withColumn("inside", F.sum("size").over(order) - F.col("size")).drop("within", "edge"), "written")
    total = F.sum("size").over(Window.orderBy("part"))
    offsets = new.groupBy("part").agg(F.sum("size").alias("size")).select("part", (total - F.col("size")).alias("offset"))
    return new.join(F.broadcast(stage(offsets, "offsets")), "part").withColumn("begin", F.col("offset") + F.col("inside"))


def _shared_intervals(written: DataFrame) -> DataFrame:
    """(last, above): where the first turns stand that a conversation shares with the one before it."""
    spot = F.expr("transform(slice(path, shared + 1, size(path)), (node, i) -> struct(node, begin + ends[i + shared] - ends[shared] AS start, begin + ends[i + shared + 1] - ends[shared] AS stop))")
    spots = written.select(F.inline(spot))
    needed = written.select("last", F.explode(F.expr("slice(path, 1, shared)")).alias("node"))
    found = needed.join(spots, "node").groupBy("last").agg(F.sort_array(F.collect_list(_interval(F.col("start"), F.col("stop")))).alias("found"))
    return found.select("last", F.aggregate("found", F.array().cast(INTERVALS), _with_interval).alias("above"))


def read_conversations(tree: DataFrame, chats: DataFrame) -> DataFrame:
    """(conv_id, text, loss_text): each conversation of `chats` (conv_id, node) as the tree spells it, and its text under the loss mask.

    A conversation is its last node and all that this node may attend to. The intervals
    are looked up by the blocks of BLOCK characters that they touch. `loss_text` holds the
    unescaped assistant texts in order, with nothing between them. Conversations that are
    alike are read once.
    """
    block = lambda at: F.floor(at / F.lit(BLOCK))
    mask = F.expr("substring(text, loss_start + 1, loss_length)")
    parts = tree.select(block(F.col("start")).alias("block"), "start", "text", unescaped(mask).alias("loss"))
    itself = F.array(_interval(F.col("start"), F.col("start") + F.length("text")))
    seen = tree.join(chats.select("node").distinct(), "node").select("node", F.inline(F.concat("ancestors", itself)).alias("from", "to"))
    seen = seen.withColumn("block", F.explode(F.sequence(block(F.col("from")), block(F.col("to") - 1))))
    found = seen.join(parts, "block").where("start >= from AND start < to")
    joined = lambda c: F.concat_ws("", F.transform("parts", lambda x: x[c]))
    whole = found.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("start", "text", "loss"))).alias("parts"))
    whole = stage(whole.select("node", joined("text").alias("text"), joined("loss").alias("loss_text")), "read")
    return chats.join(whole, "node").select("conv_id", "text", "loss_text")


def parsed_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before formatting."""
    turns = F.slice(F.split(text, r"<\|im_end\|>\n", -1), 1, F.size(F.split(text, r"<\|im_end\|>\n", -1)) - 1)
    role = lambda t: unescaped(F.replace(F.substring_index(F.substring(t, len(START) + 1, 1 << 30), "\n", 1), F.lit(LINE), F.lit("\n")))
    body = lambda t: unescaped(F.regexp_replace(t, r"\A<\|im_start\|>[^\n]*\n", ""))
    return F.transform(turns, lambda t: F.struct(role(t).alias("role"), body(t).alias("text")))
