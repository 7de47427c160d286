"""The trie of conversations against one built in plain Python."""

from __future__ import annotations

import hashlib
import random

from goldleaf.llm.ordering import numbered
from goldleaf.llm.prefix_trie import shared_beginnings

SCHEMA = "conv_id long, turn long, role string, text string, a string, depth string"


def made_up_turns(seed: int = 1) -> list[tuple]:
    """Invented conversations that share beginnings; some turns are null or empty, some conversations long."""
    pick = random.Random(seed)
    rows = []
    for conv in pick.sample(range(-50, 5000), 70):
        for turn in range(pick.choice([1, 2, 3, 5, 8, 9, 30])):
            text = pick.choices(["hello there", "a b  c", "", None], [12, 3, 1, 1])[0]
            rows.append((conv, turn if turn else None, pick.choice(["user", None]) if turn > 4 else "user", text, "x", "y"))
    return rows


def expected(rows, more=()):
    told = {conv: [] for conv in more}
    for conv, turn, role, text, *_ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        told.setdefault(conv, []).append((role or "", text or ""))
    members = {}
    for conv, turns in told.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    parents = [node[:-1] for node in members if node]
    for node, own in members.items():
        below = [other for other in members if other[:len(node)] == node]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].split()) for other in below if other)
        ends = ",".join(map(str, sorted(c for c in own if len(told[c]) == len(node))))
        yield (min(own), len(node), min(members[node[:-1]]) if node else None, len(own), parents.count(node),
               sum(other not in parents for other in below), saved, hashlib.sha256(ends.encode()).hexdigest())


def in_order(rows):
    return sorted(map(tuple, rows), key=lambda r: r[:2])


def test_matches_plain_trie(spark):
    rows = made_up_turns()
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    assert in_order(shared_beginnings(turns).collect()) == in_order(expected(rows))
    more = spark.createDataFrame([(7000,), (7000,), (-100,), (None,)], "conv_id long")
    assert in_order(shared_beginnings(turns, more).collect()) == in_order(expected(rows, (7000, -100)))


def test_odd_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert shared_beginnings(none).collect() == []
    silent = spark.createDataFrame([(3,), (1,)], "conv_id long")
    assert in_order(shared_beginnings(none, silent).collect()) == in_order(expected([], (3, 1)))
    nameless = spark.createDataFrame([(None, 1, "user", "x", "", "")], SCHEMA)
    assert shared_beginnings(nameless).collect() == []
    repeated = [(1, 0, "user", "same", "", "")] * 3
    assert in_order(shared_beginnings(spark.createDataFrame(repeated, SCHEMA)).collect()) == in_order(expected(repeated))


def test_one_long_conversation_among_short_ones(spark):
    """Positions carry over from one range of rows to the next."""
    rows = [(1, k) for k in range(5000)] + [(k, 0) for k in range(2, 300)]
    placed = numbered(spark.createDataFrame(rows, "conv_id long, turn long").repartition(7), "conv_id", ["turn"])
    assert all((r.position, r.size) == (r.turn, 5000 if r.conv_id == 1 else 1) for r in placed.collect())
