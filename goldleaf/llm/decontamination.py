"""Finding benchmark passages in documents by multi-pattern search (Wu-Manber).

Patterns are runs of 13 benchmark words.  The search reads a document from block
to block of two words: a shift table says how far it may move on, most often by
almost a whole pattern.  Where a pattern may end, its last block picks a bucket
of test strings, its first block narrows them, and a direct comparison decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.llm.texts import per_text, stage
from goldleaf.sources.tables import read_source

WINDOW = 13
# Benchmark text that one dictionary may hold; a larger benchmark is searched in parts.
# A dictionary takes about 150 times as much memory as its text: some 300 MB.
MAX_DICTIONARY_BYTES = 2 << 20

WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32
              for c in range(256))
Words = list[bytes]


def words_of(text: bytes | None) -> Words:
    """Runs of letters, digits and characters beyond ASCII, A-Z lower-cased."""
    return (text or b"").translate(WORDS).split()


class PatternSearch:
    """Patterns of one length, each with the items that hold it."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.shifts: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, dict[tuple, set]]] = {}

    def add(self, pattern: tuple, item: object) -> None:
        size = self.block
        for end in range(size, self.length + 1):
            block = pattern[end - size:end]
            self.shifts[block] = min(self.shifts.get(block, self.length), self.length - end)
        tests = self.buckets.setdefault(pattern[-size:], {}).setdefault(pattern[:size], {})
        tests.setdefault(pattern, set()).add(item)

    def find(self, words: Words) -> Iterator[tuple[int, set]]:
        """Start and items of every occurrence."""
        size, length, shifts = self.block, self.length, self.shifts
        unseen = length - size + 1
        end = length
        while end <= len(words):
            last = tuple(words[end - size:end])
            shift = shifts.get(last, unseen)
            if not shift:
                start = end - length
                tests = self.buckets[last].get(tuple(words[start:start + size]))
                if tests:
                    items = tests.get(tuple(words[start:end]))
                    if items:
                        yield start, items
                shift = 1
            end += shift


def pattern_searches(items: list[tuple[object, bytes | None]], window: int = WINDOW) -> list[PatternSearch]:
    """One search per pattern length: the windows of each item, or the whole of a shorter one."""
    searches: dict[int, PatternSearch] = {}
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            searches.setdefault(length, PatternSearch(length)).add(tuple(words[start:start + length]), item)
    return list(searches.values())


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  max_bytes: int = MAX_DICTIONARY_BYTES) -> DataFrame:
    """Where benchmark items occur in each document.

    Returns doc_id, n_words, spans (start and end in words, merged, in order) and
    items (their ids as sorted strings), one row per input row.  Null and empty
    texts, of documents or items, match nothing; repeated items count once, and
    an item without an id marks words but is not listed.  Other columns are
    ignored.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(total / max_bytes))
    if parts == 1:
        return search_texts(docs, items, window)
    spans, names = "array<struct<start: long, end: long>>", "array<string>"
    found = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"), F.array().cast(spans).alias("spans"),
                        F.array().cast(names).alias("items"))
    for part in range(parts):
        # Each document carries along what earlier parts of the benchmark found in it.
        hits = search_texts(found.select(F.struct(*found.columns).alias("doc_id"), "text"),
                            items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part), window)
        found = stage(hits.select("doc_id.doc_id", "doc_id.text", "n_words",
                                  F.concat("doc_id.spans", "spans").alias("spans"),
                                  F.array_union("doc_id.items", "items").alias("items")), "passages")
    return found.select("doc_id", "n_words", joined_spans("spans").alias("spans"), F.array_sort("items").alias("items"))


def search_texts(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Search every text for items that fit in one dictionary."""
    listed = [(row["item"], bytes(row["text"])) for row in items.where("text is not null").collect()]
    searches = docs.sparkSession.sparkContext.broadcast(pattern_searches(listed, window))

    def search(text: bytes | None) -> tuple:
        words = words_of(text)
        ends, held = {}, set()
        for patterns in searches.value:
            for start, names in patterns.find(words):
                ends[start] = max(ends.get(start, 0), start + patterns.length)
                held |= names
        return len(words), merged(sorted(ends.items())), sorted(held - {None})

    return per_text(docs, search, "n_words long, spans array<struct<start: long, end: long>>, items array<string>")


def joined_spans(spans: str) -> Column:
    """The spans of an array in order, with those that touch or overlap joined."""
    def add(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(last["end"] >= span["start"], F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer))
                      ).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<start: long, end: long>>"), add)


def merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Ordered spans with those that touch or overlap joined."""
    out: list[dict[str, int]] = []
    for start, end in spans:
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def contamination(found: DataFrame) -> DataFrame:
    """Words hit and items held per document; one in twenty words hit makes it contaminated."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256")).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold too much of the benchmark."""
    bad = contamination(find_passages(docs, benchmark)).where("contaminated").select("doc_id").distinct()
    return docs.join(bad, "doc_id", "left_anti").select(docs.columns)


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the benchmark each document holds."""
    return contamination(find_passages(read_source(spark, data_dir, "documents"),
                                       read_source(spark, data_dir, "benchmark")))
