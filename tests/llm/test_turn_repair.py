"""Repairs of made-up conversations against the cheapest of all possible edits."""

import hashlib
import random
import re
from functools import cache

from meteoflow.llm.turn_repair import conversation_digests, repair_conversations

SHAPE = re.compile(r"(s?(ua)+)?")


AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def cheapest(rows):
    """(cost, letters, repaired rows) by trying every edit of every turn; more than two inserts in a row never pay."""

    @cache
    def best(k, state, inserts=2):
        found = [(0, "", ())] if k == len(rows) and state in ("", "a") else []
        if k < len(rows):
            role, text, fault = rows[k]
            cost, letters, left = best(k + 1, state)
            found.append((3 + cost, "D" + letters, left))
            for initial in AFTER[state] if fault not in ("blank", "duplicate") else "":
                cost, letters, left = best(k + 1, initial)
                cost += fault == "truncated"
                if role[:1] == initial:
                    found.append((cost, "K" + letters, ((role, text), *left)))
                if initial in ROLES:
                    found.append((2 + cost, "R" + letters, ((ROLES[initial], text), *left)))
        for initial in AFTER[state] if inserts else "":
            if initial in ROLES:
                cost, letters, left = best(k, initial, inserts - 1)
                found.append((2 + cost, "I" + letters, ((ROLES[initial], ""), *left)))
        return min(found, default=(10**9, "", ()))

    return best(0, "")


def plain_repair(rows):
    rows = [(turn, role if role is not None else " ", text if text is not None else " ") for turn, role, text in rows]
    seen, judged, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        inner = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not inner else "duplicate" if (role, text) in seen else None if inner[-1] in ".!?" else "truncated"
        seen.add((role, text))
        judged.append((role, text, fault))
        if fault:
            counts[fault] += 1
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, letters, left = cheapest(judged)
    assert SHAPE.fullmatch("".join(role[0] for role, _ in left))
    return gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, letters, list(left)


def made_up_conversations():
    rng, chats = random.Random(4), {}
    for conv_id in range(250):
        turn, rows = rng.randrange(3), []
        for _ in range(rng.randrange(1, 9)):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None, "ünknown"])
            rows.append((turn, role, rng.choice(["Yes.", "Why?", "cut off", " \t", "", None, "one. \n", f"Number {rng.randrange(9)}."])))
            turn += rng.choice([1, 1, 1, 2, 5])
        if rng.random() < 0.1:
            rows[0] = (None, *rows[0][1:])
        if rng.random() < 0.2:
            rows.insert(1, rows[0])
        chats[conv_id] = rows
    chats[None] = chats[3]
    chats[900] = [(k, ("user", "assistant")[k % 2], f"Number {k}.") for k in range(2001)]
    return chats


def test_repairs_equal_the_cheapest_of_all(spark):
    chats = made_up_conversations()
    rows = [(c, *row, "x") for c, chat in chats.items() for row in chat]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, given string").repartition(5)
    report, repaired = repair_conversations(turns)
    left = {}
    for r in repaired.orderBy("position").collect():
        left.setdefault(r.conv_id, []).append((r.role, r.text))
    assert report.count() == len(chats)
    long = chats.pop(900)
    for r in report.where("conv_id <> 900 OR conv_id IS NULL").collect():
        got = (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, left.get(r.conv_id, []))
        assert got == plain_repair(chats[r.conv_id]), r.conv_id
    (r,) = report.where("conv_id = 900").collect()
    assert (r.cost, r.audit) == (2, "K" * 2001 + "I") and left[900] == [(role, text) for _, role, text in long] + [("assistant", "")]
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()}
    assert digests == {c: hashlib.sha256("\n".join(f"{role}:{text}" for role, text in chat).encode()).hexdigest() for c, chat in left.items()}


def test_empty_table(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == repaired.count() == conversation_digests(repaired).count() == 0
