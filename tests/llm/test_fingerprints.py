"""Fingerprints against exact shares of word shingles."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from goldleaf.llm import fingerprints
from tests.llm.conftest import by_id


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def likeness(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


@pytest.fixture(scope="module")
def pairs():
    """Invented texts beside versions that keep the first part."""
    pick = random.Random(9)
    words = [f"w{k}" for k in range(4000)]
    rows = [(1, None, ""), (2, "one two", "One  two"), (3, "same text", "other text"), (4, "x", None)]
    for k in range(5, 120):
        text = pick.choices(words, k=pick.choice([4, 5, 30, 700, 3000]))
        keep = len(text) * pick.randint(0, 10) // 10
        rows.append((k, " ".join(text), " ".join([*text[:keep], *pick.choices(words, k=len(text) - keep)])))
    return rows


def test_estimates_are_close_and_exact_for_short_texts(spark, pairs):
    docs = spark.createDataFrame(pairs, "doc_id long, a string, b string").select(
        "doc_id", fingerprints.sketch("a").alias("a"), fingerprints.sketch("b").alias("b"))
    got = by_id(docs.select("doc_id", fingerprints.resemblance("a", "b").alias("near"), fingerprints.containment("a", "b").alias("within"),
                            fingerprints.distinct_shingles("a").alias("n"), fingerprints.as_text("a").alias("written")))
    gaps = []
    for doc, a, b in pairs:
        a, b, row = shingles(a), shingles(b), got[doc]
        if len(a | b) <= fingerprints.SIZE:
            assert row["near"] == likeness(a, b) and row["within"] == (len(a & b) / len(a) if a else 1.0)
        gaps.append(row["near"] - likeness(a, b))
        assert row["n"] == len(a) if len(a) < fingerprints.SIZE else abs(row["n"] / len(a) - 1) < 0.6
        assert len(row["written"]) == 8 * min(len(a), fingerprints.SIZE)
    assert max(map(abs, gaps)) < 0.3 and abs(sum(gaps) / len(gaps)) < 0.03


def test_parts_merge_to_the_fingerprint_of_the_whole(spark, pairs):
    """Parts that overlap by four words hold all shingles of the text."""
    parts = []
    for doc, text, _ in pairs:
        words = (text or "").split()
        parts += [(doc, " ".join(words[i:i + 104])) for i in range(0, max(len(words) - 4, 1), 100)]
    merged = fingerprints.merged(spark.createDataFrame(parts, "doc_id long, text string").select(
        "doc_id", fingerprints.sketch("text").alias("sketch")), ["doc_id"])
    whole = spark.createDataFrame(pairs, "doc_id long, text string, b string").select(
        "doc_id", fingerprints.sketch("text").alias("sketch"))
    assert by_id(merged) == by_id(whole)


def test_edited_documents(spark, docs, no_docs, texts):
    edited = docs.withColumn("edited", F.concat("text", F.lit(" and more"))).withColumn("next_id", F.col("doc_id") + 1)
    got = by_id(fingerprints.compare_edits(edited))
    for doc, text in enumerate(texts):
        row = got[doc]
        assert row["n_chars"] == len(text or "")
        assert row["edited_sha256"] == hashlib.sha256((f"{text} and more" if text is not None else "").encode()).hexdigest()
        assert (row["near_next"] is None) == (doc == len(texts) - 1)
    same = {}
    for doc, text in enumerate(texts):
        assert same.setdefault(text or "", got[doc]["fingerprint"]) == got[doc]["fingerprint"]
    empty = no_docs.withColumn("edited", F.col("text")).withColumn("next_id", F.col("doc_id"))
    assert fingerprints.compare_edits(empty).collect() == []
