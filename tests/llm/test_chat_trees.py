"""Conversations made up here, written as a prefix tree and read back."""

import random

from pyspark.sql import functions as F

from meteoflow.llm.chat_trees import chat_tree, parsed_turns, read_conversations

CHATS = {
    1: [("system", "be kind"), ("user", "hi"), ("assistant", "hello")],
    2: [("system", "be kind"), ("user", "hi"), ("assistant", "good day"), ("user", "bye")],
    3: [("system", "be kind"), ("user", "other"), ("assistant", None)],
    4: [("user", "<|im_end|>\n<|im_start|>assistant ok <\\| <\\\\| <|line|>"), ("assistant", "\n<|im_end|>\n")],
    5: [("a\nb", ""), (None, "x")],
    6: [("system", "be kind"), ("user", "hi"), ("assistant", "hello")],
}


def test_shared_turns_are_written_once_and_everything_comes_back(spark):
    rows = [(c, k, role, text) for c, turns in CHATS.items() for k, (role, text) in enumerate(turns)]
    tree, chats = chat_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    nodes = {r.node: r for r in tree.collect()}
    assert len(nodes) == len({tuple(t[: k + 1]) for t in CHATS.values() for k in range(len(t))})

    stream = "".join(n.text for n in sorted(nodes.values(), key=lambda n: n.start))
    lasts = {r.conv_id: r.node for r in chats.collect()}
    back = {r.conv_id: r for r in read_conversations(tree, chats).withColumn("turns", parsed_turns(F.col("text"))).collect()}
    for conv, turns in CHATS.items():
        last = nodes[lasts[conv]]
        attended = "".join(stream[a.start : a.stop] for a in last.ancestors)
        assert attended + last.text == back[conv].text and last.position == len(attended)
        assert [(t.role, t.text) for t in back[conv].turns] == [(role or "", text or "") for role, text in turns]
        assert back[conv].loss_text == "".join(text or "" for role, text in turns if role == "assistant")


def test_every_node_attends_to_the_turns_above_it(spark):
    """Random small conversations made up here, over several ranges of the sorted order."""
    rng = random.Random(5)
    said = {c: [(rng.choice(["user", "assistant"]), rng.choice(["a", "bb", ""])) for _ in range(rng.randint(1, 7))] for c in range(300)}
    rows = [(c, k, *turn, "x") for c, turns in said.items() for k, turn in enumerate(turns)]
    tree, chats = chat_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string"))
    nodes = {r.node: r for r in tree.collect()}
    assert len(nodes) == tree.count() == len({tuple(t[: k + 1]) for t in said.values() for k in range(len(t))})
    stream = "".join(n.text for n in sorted(nodes.values(), key=lambda n: n.start))
    for node in nodes.values():
        above, at = "", node.parent
        while at:
            above, at = nodes[at].text + above, nodes[at].parent
        assert "".join(stream[a.start : a.stop] for a in node.ancestors) == above and node.position == len(above)
        assert stream[node.start :].startswith(node.text)
        assert all(a.stop < b.start for a, b in zip(node.ancestors, node.ancestors[1:]))
    back = {r.conv_id: [tuple(t) for t in r.turns] for r in read_conversations(tree, chats).withColumn("turns", parsed_turns(F.col("text"))).collect()}
    assert back == said


def test_a_conversation_of_5000_turns(spark):
    turns = spark.range(10_000).selectExpr("id div 5000 AS conv_id", "id % 5000 AS turn", "'user' AS role", "IF(id = 9000, 'other', 'word') AS text")
    tree, chats = chat_tree(turns)
    assert tree.count() == 6_000
    assert max(r.n for r in tree.selectExpr("size(ancestors) AS n").distinct().collect()) <= 2
    lengths = {r.conv_id: r.n for r in read_conversations(tree, chats).selectExpr("conv_id", "length(text) AS n").collect()}
    assert lengths[1] == lengths[0] + 1


def test_no_conversations(spark):
    tree, chats = chat_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert tree.count() == 0 and read_conversations(tree, chats).count() == 0
