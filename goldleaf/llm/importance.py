"""Choosing documents like good ones by importance resampling.

Two generative models of hashed n-grams are counted: one over the target text
(documents labelled good), one over all documents.  Each tells how likely a text
is to hold an n-gram, so one repetitive text can't shift it.  A document's log
weight is the sum of the log ratios of its n-grams.  Documents are then drawn
without replacement in proportion to their weights: each key is the weight plus
Gumbel noise, and the documents with the largest keys stay.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.llm.texts import ODD, WordHashes, mixed, ngram_hashes, per_text, stage
from goldleaf.sources.tables import read_source

BUCKETS = 1 << 20
# Labelled rows used to fit the target model and the cut, at most.
MAX_LABELS = 50_000
# A log ratio shrinks to half where target and raw counts differ by so many standard errors that chance
# alone would do it to about this many of all n-grams compared, and at this many errors at least.
BY_CHANCE = 25
LEAST_ERRORS = 3.0
# How steeply it shrinks.
STEEPNESS = 8
# Log ratios count only where the frequencies differ by more than this factor.  Smaller differences come from the
# mix of topics and languages and would add up to a verdict on the length of a text.
MIN_FACTOR = 2.5
PRIOR = 0.5
# Scale of the Gumbel noise against the log weights.
TEMPERATURE = 0.25

LETTERS = bytes(c for c in range(256) if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 or 65 <= c <= 90)
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c in LETTERS else 32 for c in range(256))
# Stands for a word that comes five times in a row.
STUTTER = np.uint64(7)
_hashes = WordHashes()


def buckets(text: bytes | None) -> np.ndarray:
    """Buckets of the n-grams a text holds, each once.

    These are its plain words (lower case, no punctuation), pairs of words as
    written, pairs of punctuation marks with all letters left out, and a sign
    for a word said five times in a row.
    """
    text = text or b""
    plain = mixed(_hashes.of(text.translate(PLAIN).split()) + ODD)
    written = _hashes.of(text.split())
    marks = ngram_hashes(_hashes.of(text.translate(None, LETTERS).split()), 2) * ODD
    same = written[1:] == written[:-1]
    stutter = [STUTTER] if (same[3:] & same[2:-1] & same[1:-2] & same[:-3]).any() else []
    found = np.concatenate([plain, ngram_hashes(written, 2), marks, np.array(stutter, np.uint64)])
    return np.unique(found % np.uint64(BUCKETS)).astype(np.int64)


def labelled_sample(labels: DataFrame, max_labels: int = MAX_LABELS) -> DataFrame:
    """At most ``max_labels`` labelled documents, chosen by hash, with ``target`` true for the good ones."""
    return (labels.select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("target"))
            .where("target is not null").orderBy(F.xxhash64("doc_id"), "target").limit(max_labels)
            .groupBy("doc_id").agg(F.min("target").alias("target")))


def bucket_counts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """How many of all documents, and of the target documents, hold each bucket."""
    known = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(
        F.broadcast(sample.where("target").select("doc_id", "target")), "doc_id", "left").select("text", "target")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            texts = batch.column(0).to_pylist()
            wanted = batch.column(1).to_pylist()
            for start in range(0, len(texts), 256):
                found = [buckets(text) for text in texts[start:start + 256]]
                good = [b for b, target in zip(found, wanted[start:start + 256]) if target]
                counts[0] += np.bincount(np.concatenate(found), minlength=BUCKETS)
                if good:
                    counts[1] += np.bincount(np.concatenate(good), minlength=BUCKETS)
        used = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(row[used]) for row in counts)],
                                         ["bucket", "raw", "target"])

    return known.mapInArrow(run, "bucket long, raw long, target long").groupBy("bucket").agg(
        F.sum("raw").alias("raw"), F.sum("target").alias("target"))


def shrunk_ratio(raw: Column, target: Column, share: float, half: float) -> Column:
    """Log ratio of target to expected count, the closer to 0 the weaker the evidence; half of it at ``half`` errors."""
    expected = raw * share
    ratio = F.log((target + PRIOR) / (expected + PRIOR))
    evidence = F.pow(F.abs(target - expected) / F.sqrt(expected + 1) / half, F.lit(STEEPNESS))
    return F.when(F.abs(ratio) > math.log(MIN_FACTOR), ratio * evidence / (evidence + 1)).otherwise(0.0)


def log_ratios(counts: DataFrame) -> DataFrame:
    """Buckets whose target frequency differs from the raw one by more than the mix of texts explains.

    Besides ``ratio``, ``in_target`` and ``in_other`` are the log ratios without one document that holds
    the bucket: a target document, or another one.
    """
    raw, target = counts.agg(F.sum("raw"), F.sum("target")).first()
    share = float((target or 0) / (raw or 1))
    compared = counts.where(F.col("raw") * share >= 5).count()
    half = max(LEAST_ERRORS, math.sqrt(2 * math.log(max(compared / BY_CHANCE, 1))))
    others = F.greatest(F.col("raw") - 1, F.lit(0))
    ratios = counts.select("bucket", shrunk_ratio(F.col("raw"), F.col("target"), share, half).alias("ratio"),
                           shrunk_ratio(others, F.greatest(F.col("target") - 1, F.lit(0)), share, half).alias("in_target"),
                           shrunk_ratio(others, F.col("target"), share, half).alias("in_other"))
    return ratios.where("ratio != 0 or in_target != 0 or in_other != 0")


def best_cut(weights: np.ndarray, target: np.ndarray) -> float:
    """The log weight that best parts target documents from others, by the mean of both error rates."""
    if not target.any() or target.all():
        return -np.inf
    order = np.argsort(weights, kind="stable")
    ordered, good = weights[order], target[order]
    # Errors if everything before position i is rejected.
    lost = np.concatenate([[0], np.cumsum(good)]) / good.sum()
    passed = 1 - np.concatenate([[0], np.cumsum(~good)]) / (~good).sum()
    cuts = np.concatenate([[True], ordered[1:] > ordered[:-1], [False]])
    at = int(np.argmin(np.where(cuts, lost + passed, np.inf)))
    return -np.inf if at == 0 else float((ordered[at - 1] + ordered[at]) / 2)


def kth_largest(df: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """The k-th largest value, by counting ever finer bins: at most ``bins`` counts reach the driver at once."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) / bins
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        counts = (df.where(F.col(column).between(low, high)).groupBy(place.alias("bin"))
                  .agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
                  .orderBy(F.desc("bin")).collect())
        for row in counts:
            if k <= row["n"]:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
        if len(counts) == 1 and width == 0:
            break
    return low


def weigh_documents(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, float]:
    """The log weight of every document, and the cut between target-like and other ones."""
    sample = stage(labelled_sample(labels), "labelled-sample")
    # At most one row per bucket.
    found = log_ratios(stage(bucket_counts(docs, sample), "bucket-counts")).toArrow()
    dense = np.zeros((BUCKETS, 3))
    dense[found["bucket"].to_numpy()] = np.column_stack([found[c].to_numpy() for c in ("ratio", "in_target", "in_other")])
    ratios = docs.sparkSession.sparkContext.broadcast(dense)
    weighed = stage(per_text(docs, lambda text: tuple(ratios.value[buckets(text)].sum(axis=0).tolist()),
                             "log_weight double, in_target double, in_other double"), "log-weights")
    # The cut is fitted to weights that a document's own n-grams had no part in, as for documents without a label.
    known = weighed.join(F.broadcast(sample), "doc_id").select(
        F.when(F.col("target"), F.col("in_target")).otherwise(F.col("in_other")).alias("log_weight"), "target").toPandas()
    cut = best_cut(known["log_weight"].to_numpy(float), known["target"].to_numpy(bool))
    return weighed.select("doc_id", "log_weight"), cut


def resample(docs: DataFrame, labels: DataFrame, keep: int | None = None) -> DataFrame:
    """Weigh every document and draw the ones to keep.

    Returns doc_id, log_weight and kept, one row per input row.  ``keep`` is the
    number to draw, or all if there are fewer; without it, as many are drawn as have a
    weight on the target side of the cut.  The noise comes from the id, so runs agree and repeated
    rows share their fate; rows that tie at the last place all stay.  Null and
    empty texts weigh 0.  Without labels of both kinds everything is kept.
    """
    weighed, cut = weigh_documents(docs, labels)
    keep = weighed.where(F.col("log_weight") >= cut).count() if keep is None else min(keep, weighed.count())
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit("gumbel"), "doc_id"), 11) + 0.5) / F.lit(float(1 << 53))
    drawn = weighed.withColumn("key", F.col("log_weight") - TEMPERATURE * F.log(-F.log(uniform)))
    last = kth_largest(drawn, "key", keep) if keep > 0 else np.inf
    return drawn.select("doc_id", "log_weight", F.coalesce(F.col("key") >= float(last or 0), F.lit(False)).alias("kept"))


def importance_resampling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weigh all documents against those labelled good and not toxic, and draw the ones to keep."""
    return resample(read_source(spark, data_dir, "documents"), read_source(spark, data_dir, "labels"))
