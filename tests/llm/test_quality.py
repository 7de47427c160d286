from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from goldleaf.llm.host_rules import judge_documents, prior_strength
from goldleaf.llm.importance import (BY_CHANCE, LEAST_ERRORS, MIN_FACTOR, PRIOR, STEEPNESS, TEMPERATURE, best_cut, buckets,
                                     kth_largest, log_ratios, resample)

from .conftest import by_id

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text: str | None) -> dict:
    words = WORD.findall(text or "")
    places = defaultdict(list)
    for i in range(len(words) - 4):
        places[tuple(words[i:i + 5])].append(i)
    repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(5)}
    seen, lines = set(), 0
    for line in (text or "").split("\n"):
        lines += bool(WORD.search(line)) and line in seen
        seen.add(line)
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_dup_lines": lines,
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")), "n_repeat_words": len(repeated),
            "base_failed": len(words) < 10 or 100 * len(repeated) > 20 * len(words)}


def test_counts_agree_with_plain_counting(docs, texts):
    got = by_id(judge_documents(docs))
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = counted(text)
        assert {k: got[i][k] for k in want} == want, i


def test_bad_host_takes_its_documents_along(spark):
    good = " ".join(f"word{i}" for i in range(40))
    rows = [(i, good if i % 10 == 0 else "short", "bad") for i in range(200)]
    rows += [(1000 + i, good, f"host{i % 20}") for i in range(400)]
    # One failing document does not condemn a host; documents without a host stand alone.
    rows += [(2000, "short", "tiny"), (2001, good, "tiny"), (2002, good, None), (2003, "short", None)]
    got = by_id(judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert not any(got[i]["kept"] for i in range(200))
    assert all(got[1000 + i]["kept"] for i in range(400))
    assert [got[i]["kept"] for i in (2000, 2001, 2002, 2003)] == [False, True, True, False]


def test_prior_follows_the_spread_between_hosts():
    rng = np.random.default_rng(3)
    sizes = np.full(3000, 50.0)
    for strength in (4, 40):
        failures = rng.binomial(50, rng.beta(0.2 * strength, 0.8 * strength, 3000))
        got = prior_strength(3000, sizes.sum(), (sizes**2).sum(), failures.sum(), (failures**2 / sizes).sum())
        assert abs(got - strength) < 0.2 * strength


def test_no_documents(no_docs, spark):
    assert judge_documents(no_docs).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert resample(no_docs, labels).count() == 0


def test_resampling_tells_held_out_documents_apart(spark):
    """Invented good texts and junk; half of them are labelled, the other half must be told apart."""
    rng = np.random.default_rng(7)
    plain = [f"w{i}" for i in range(300)]
    junk = [f"buy{i}!!" for i in range(40)]
    rows, labels = [], []
    for i in range(1200):
        bad = i % 5 == 0
        words = rng.choice(plain, 80).tolist()
        if bad:
            words[10:30] = rng.choice(junk, 20).tolist()
        rows.append((i, " ".join(words)))
        if i % 2:
            labels.append((i, int(not bad or i % 3 == 0), int(bad)))
    rows += [(5000, None), (5001, "")]
    labels += [(1, 1, None), (9999, 1, 0), (7, None, None)]
    got = by_id(resample(spark.createDataFrame(rows, "doc_id long, text string"),
                         spark.createDataFrame(labels, "doc_id long, quality int, toxic int")))
    assert len(got) == len(rows)
    held_out = [i for i in range(0, 1200, 2)]
    right = sum(got[i]["kept"] == (i % 5 != 0) for i in held_out)
    assert right / len(held_out) > 0.98
    assert got[5000]["log_weight"] == 0


@pytest.mark.parametrize("n", [1000, 10_000])
def test_few_insults_are_enough(spark, n):
    """Invented texts, an eighth of them with insults; two in five are labelled, the others must be told apart."""
    rng = np.random.default_rng(11)
    insults = [f"insult{i}" for i in range(10)]
    rows, labels = [], []
    for i in range(n):
        words = [f"w{k}" for k in (3000 * rng.random(rng.integers(40, 200)) ** 3).astype(int)]
        if i % 8 == 0:
            for at in rng.choice(len(words), 5, replace=False):
                words[at] = insults[rng.integers(10)]
        rows.append((i, " ".join(words)))
        if i % 5 < 2:
            labels.append((i, 1, int(i % 8 == 0)))
    got = by_id(resample(spark.createDataFrame(rows, "doc_id long, text string"),
                         spark.createDataFrame(labels, "doc_id long, quality int, toxic int")))
    held_out = [i for i in range(n) if i % 5 >= 2]
    assert np.mean([not got[i]["kept"] for i in held_out if i % 8 == 0]) > 0.9
    assert np.mean([not got[i]["kept"] for i in held_out if i % 8]) < 0.05


def test_everything_stays_without_labels(docs, spark, texts):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = by_id(resample(docs, labels))
    assert len(got) == len(texts) and all(r["kept"] for r in got.values())


def test_number_to_keep(docs, spark):
    labels = spark.createDataFrame([(8, 1, 0), (9, 0, 0)], "doc_id long, quality int, toxic int")
    assert resample(docs, labels, keep=7).where("kept").count() == 7
    assert resample(docs, labels, keep=0).where("kept").count() == 0


def test_kth_largest(spark):
    values = [5.0, 1.0, 1.0, -3.5, 8.25, 8.25, 0.0, 2e-9, 1e-9]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in range(1, len(values) + 1):
        assert kth_largest(df, "v", k, bins=3) == sorted(values, reverse=True)[k - 1]
    assert kth_largest(df.where(F.col("v") == 8.25), "v", 2) == 8.25


def test_cut_and_ratios(spark):
    assert best_cut(np.array([-9.0, -8, -1, 0, 1]), np.array([False, False, True, True, True])) == -4.5
    assert best_cut(np.array([1.0, 2.0]), np.array([True, True])) == -np.inf
    counts = spark.createDataFrame([(0, 1000, 500), (1, 1000, 0), (2, 1000, 510)], "bucket long, raw long, target long")
    (only,) = log_ratios(counts).collect()
    assert only["bucket"] == 1 and only["ratio"] < -5


def test_weights_and_draw_match_plain_python(docs, spark, texts, no_docs):
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(len(texts))], "doc_id long, quality int, toxic int")
    held = [set(buckets((t or "").encode()).tolist()) for t in texts]
    raw, target = Counter(), Counter()
    for i, own in enumerate(held):
        raw.update(own)
        target.update(own if i % 2 else ())
    share = sum(target.values()) / sum(raw.values())
    half = max(LEAST_ERRORS, math.sqrt(2 * math.log(max(sum(n * share >= 5 for n in raw.values()) / BY_CHANCE, 1))))

    def ratio(bucket):
        expected = raw[bucket] * share
        value = math.log((target[bucket] + PRIOR) / (expected + PRIOR))
        evidence = (abs(target[bucket] - expected) / math.sqrt(expected + 1) / half) ** STEEPNESS
        return value * evidence / (evidence + 1) if abs(value) > math.log(MIN_FACTOR) else 0

    noise = {r.doc_id: -math.log(-math.log(((r.h % (1 << 64) >> 11) + 0.5) / (1 << 53)))
             for r in docs.select("doc_id", F.xxhash64(F.lit("gumbel"), "doc_id").alias("h")).collect()}
    weights = {i: sum(map(ratio, own)) for i, own in enumerate(held)}
    first = sorted(weights, key=lambda i: -weights[i] - TEMPERATURE * noise[i])
    for keep in (7, len(texts) + 20):
        got = by_id(resample(docs, labels, keep=keep))
        assert all(row["log_weight"] == pytest.approx(weights[i], abs=1e-9) for i, row in got.items())
        assert {i for i, row in got.items() if row["kept"]} == set(first[:keep])
    assert resample(no_docs, labels, keep=5).collect() == []
