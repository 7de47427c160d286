"""Quality rules judged per host.

A document that breaks a base rule goes.  One that keeps them all still goes if
its host is bad: for each rule the share of failing documents is taken per host
and shrunk towards the overall share with a beta prior fitted to all hosts, so
that a host with few documents is not judged by chance.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.llm.texts import WordHashes, ngram_hashes, per_text, stage
from goldleaf.sources.tables import read_source

SPACES = b" \t\n\v\f\r"
CONTINUATION = bytes(range(0x80, 0xC0))
SYMBOLS = b"#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# A host goes when more than this share of its documents fails one rule.
MAX_HOST_FAILURES = 0.5

_hashes = WordHashes()


def repeated_words(words: list[bytes]) -> int:
    """Words inside a window of five words that occurs twice or more in the text."""
    windows = ngram_hashes(_hashes.of(words), WINDOW)
    if len(windows) < 2:
        return 0
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(windows, twice))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: bytes | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and repeated words."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text.translate(None, SPACES + CONTINUATION)),
            len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words))


def document_counts(docs: DataFrame, host: str = "source") -> DataFrame:
    """Counts per document, with its host.  Repeated ids must be copies of a row."""
    counts = per_text(
        docs.select(F.struct("doc_id", F.col(host).alias("host")).alias("doc_id"), "text"), text_counts,
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long")
    return counts.select("doc_id.*", *counts.columns[1:])


def base_failed() -> Column:
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def default_rules() -> dict[str, Column]:
    """Failure conditions whose rates are judged per host."""
    return {
        "few_words": F.col("n_words") < MIN_WORDS,
        "repetitive": 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"),
        "symbols": 2 * F.col("n_symbols") > F.col("n_words"),
        "repeated_lines": (F.col("n_dup_lines") > 2) & (50 * F.col("n_dup_lines") > F.col("n_words")),
    }


def prior_strength(hosts: float, rows: float, squares: float, failures: float, spread: float) -> float:
    """The beta prior's weight in documents, by moments.

    ``squares`` is the sum of squared host sizes and ``spread`` that of
    failures² / size.  Hosts that differ no more than chance explains get a
    prior that outweighs them.
    """
    rate = failures / rows
    free = hosts - 1
    room = rows - squares / rows - free
    if free <= 0 or room <= 0 or rate in (0, 1):
        return 1e9
    correlation = ((spread - rows * rate * rate) / (rate * (1 - rate)) - free) / room
    return 1 / min(max(correlation, 1e-9), 1) - 1


def host_rates(counts: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Per host its documents and, for each rule, the shrunk failure rate."""
    hosts = counts.where("host is not null").groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), *(F.count_if(rule).alias(name) for name, rule in rules.items()))
    size = F.col("n").cast("double")
    totals = hosts.agg(
        F.count(F.lit(1)).alias("hosts"), F.sum(size).alias("rows"), F.sum(size * size).alias("squares"),
        *(F.sum(name).alias(f"f_{name}") for name in rules),
        *(F.sum(F.col(name) * F.col(name) / size).alias(f"s_{name}") for name in rules)).first()
    if not totals["hosts"]:
        return hosts
    rates = {}
    for name in rules:
        weight = prior_strength(totals["hosts"], totals["rows"], totals["squares"], totals[f"f_{name}"],
                                totals[f"s_{name}"])
        rates[name] = (F.col(name) + weight * totals[f"f_{name}"] / totals["rows"]) / (size + weight)
    return hosts.withColumns(rates)


def judge_documents(docs: DataFrame, rules: dict[str, Column] | None = None, host: str = "source",
                    max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """Counts and verdicts for every document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept and host_failed, one row per input row.  A null or empty
    text has no words and fails; a document without a host is judged by itself;
    other columns of ``docs`` are ignored.
    """
    rules = rules or default_rules()
    counts = stage(document_counts(docs, host), "text-counts")
    bad = host_rates(counts, rules).where(F.greatest(*map(F.col, rules), F.lit(0)) > max_failures)
    return (counts.join(bad.select("host", F.lit(True).alias("host_failed")), "host", "left")
            .withColumns({"host_failed": F.coalesce("host_failed", F.lit(False)), "base_failed": base_failed()})
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & ~F.col("host_failed")).alias("kept"), "host_failed"))


def host_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by its own text and by its source."""
    return judge_documents(read_source(spark, data_dir, "documents"))
