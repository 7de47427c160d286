"""The manifest against plain binary trees built in Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from goldleaf.llm.manifest import Block, folded, layout, leaf_digest, manifest_digests, parent, prove
from tests.llm.conftest import by_id


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def levels_over(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        level = levels[-1]
        levels.append([digest(*level[i:i + 2]) for i in range(0, len(level), 2)])
    return levels


def siblings(levels, at):
    for level in levels[:-1]:
        yield level[at ^ 1] if at ^ 1 < len(level) else None, at % 2
        at //= 2


def expected(rows):
    """doc_id -> leaf, subroot, root and digest of the proof, for rows of doc_id, source, lang, n_chars, text."""
    by_lang = {}
    for row in sorted(rows):
        by_lang.setdefault(row[2], []).append(row)
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: levels_over([leaf_of(*row) for row in by_lang[lang]]) for lang in langs}
    top = levels_over([trees[lang][-1][0] for lang in langs])
    return {row[0]: (trees[lang][0][i], trees[lang][-1][0], top[-1][0], digest(*[
        s for s, _ in [*siblings(trees[lang], i), *siblings(top, k)] if s]))
        for k, lang in enumerate(langs) for i, row in enumerate(by_lang[lang])}


def test_layout_places_every_node_once_and_upper_half_first():
    assert layout(4).tolist() == [0, 1, 2, 3, 6, 9, 12, 4, 5, 7, 8, 10, 11, 13, 14]
    for levels in range(1, 14):
        assert sorted(layout(levels)) == list(range((1 << levels) - 1))


@pytest.mark.parametrize("count", [1, 2, 3, 5, 8, 13])
def test_proofs_of_a_block_lead_to_its_root(count):
    leaves = [bytes([k]) * 32 for k in range(count)]
    block = Block.over(leaves, 4)
    level = leaves
    for _ in range(4):
        level = [parent(*level[i:i + 2]) for i in range(0, len(level), 2)]
    assert [block.root()] == level
    assert all(folded(leaf, block.proof(k, count)) == block.root() for k, leaf in enumerate(leaves))
    assert folded(leaves[0], block.proof(count - 1, count)) != block.root() or count == 1


def test_trees_of_many_blocks_match_plain_trees(spark):
    pick = random.Random(3)
    # Ids are distinct, so sorting never compares a null field.
    rows = [(k, pick.choice([None, "s", ""]), pick.choices([None, "", "en", "é"], [1, 1, 20, 3])[0],
             pick.choice([None, k]), pick.choice([None, "", "text é", str(k)])) for k in pick.sample(range(-9000, 9000), 9000)]
    rows.append((20_001, None, "xx", None, None))
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(5)
    got = {r[0]: tuple(r)[1:] for r in manifest_digests(docs).collect()}
    assert len(got) == len(rows) and all(r[-1] and r[-2] == r[2] for r in got.values())
    assert {k: r[:4] for k, r in got.items()} == expected(rows)


def test_a_changed_row_is_found_and_others_hold(docs):
    changed = F.when(F.col("doc_id") % 5 == 0, F.lit("x")).otherwise(F.col("text"))
    shown = docs.withColumn("shown", leaf_digest("doc_id", "source", "lang", "n_chars", changed))
    for doc, row in by_id(prove(shown, presented="shown")).items():
        assert row["verified"] == (doc % 5 != 0) == (row["folded_root"] == row["root"])


def test_odd_tables(docs, no_docs):
    assert manifest_digests(no_docs).collect() == []
    one = manifest_digests(docs.where("doc_id = 3")).collect()[0]
    assert one.leaf == one.subroot == one.root == one.folded_root and one.proof_sha256 == digest("")
    twice = docs.unionByName(docs)
    rows = manifest_digests(twice).collect()
    assert len(rows) == 2 * docs.count() and all(r.verified for r in rows)
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert all(r.verified for r in manifest_digests(nameless).collect())
