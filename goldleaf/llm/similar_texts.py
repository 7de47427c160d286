"""Groups of documents whose word shingles mostly agree (a Jaccard join).

1. Documents with equal shingle sets become one text.
2. Every text gets signatures made of least hashes.  Two similar texts share at
   least one of them: the number of signatures is set so that of pairs right at
   the threshold fewer than one in 10^12 share none.
3. Texts linked by signatures form fields.  In each field every text is looked
   up in inverted lists of the others, skipping by list length: short lists are
   merged with a heap, long lists only probed by binary search for what the
   merge left over.  Fields too large for one task are dealt out as pairs of
   blocks.
4. The links found join texts, and through them documents, to components.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.llm.components import connected_components
from goldleaf.llm.texts import ODD, WordHashes, mixed, ngram_hashes, per_text, stage
from goldleaf.sources.tables import read_source

# Least hashes in a signature, and the chance that a pair at the threshold shares no signature.
ROWS = 4
MISSED = 1e-12
# Shingles that one task indexes at a time.
BLOCK = 1_000_000
# Weight of a probe against a merge step when lists are parted into short and long.
PROBE_COST = 0.01

_hashes = WordHashes()


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Distinct hashes of ``size``-word shingles, A-Z lower-cased; a shorter text is one shingle."""
    words = _hashes.of((text or b"").lower().split())
    if 0 < len(words) < size:
        return ngram_hashes(words, len(words)) ^ np.uint64(len(words))
    return np.unique(ngram_hashes(words, size))


def spare(count: int, percent: int) -> int:
    """Shingles of a set that a similar one may lack."""
    return count * (100 - percent) // 100


def factors(percent: int) -> np.ndarray:
    """Odd factors that each put hashes in another order: ROWS for every signature."""
    bands = math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** ROWS)) if percent < 100 else 1
    return mixed(np.arange(1, bands * ROWS + 1, dtype=np.uint64) * ODD) | np.uint64(1)


def signatures(shingles: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """One hash for every ROWS orders, made of the set's least member in each."""
    least = np.full(len(orders), np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 1024):
        least = np.minimum(least, (shingles[start:start + 1024, None] * orders).min(axis=0))
    total = np.arange(len(orders) // ROWS, dtype=np.uint64)
    for column in least.reshape(-1, ROWS).T:
        total = mixed(total * ODD + column)
    return total.view(np.int64)


class InvertedLists:
    """Which of some sets hold a shingle, for searches by overlap (T-occurrence with DivideSkip)."""

    def __init__(self, sets: list[np.ndarray], members: np.ndarray):
        self.count = len(sets)
        self.sizes = np.array([len(s) for s in sets])
        shingles = np.concatenate([sets[m] for m in members])
        order = np.argsort(shingles, kind="stable")
        self.owners = np.repeat(members, self.sizes[members])[order]
        self.shingles, self.starts, self.lengths = np.unique(shingles[order], return_index=True, return_counts=True)
        # (shingle, owner) as one ascending number, for binary probes.
        self.pairs = np.repeat(np.arange(len(self.shingles)), self.lengths) * self.count + self.owners

    def search(self, query: int, shingles: np.ndarray, open_: np.ndarray, percent: int) -> list[int]:
        """Sets still ``open_`` that reach the similarity with the set ``query``."""
        size = len(shingles)
        least = size - spare(size, percent)
        lists = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        # Lists that hold nothing but the query itself count as empty.
        lists = lists[(self.shingles[lists] == shingles)
                      & ((self.lengths[lists] > 1) | (self.owners[self.starts[lists]] != query))]
        if len(lists) < least:
            return []
        lists = lists[np.argsort(self.lengths[lists], kind="stable")]
        longest = int(self.lengths[lists[-1]])
        long_ = min(least - 1, int(least / (PROBE_COST * math.log2(longest + 1) + 1)))
        short = lists[:len(lists) - long_]
        merged = heapq.merge(*(self.owners[start:start + length].tolist()
                               for start, length in zip(self.starts[short], self.lengths[short])))
        found = [(owner, sum(1 for _ in run)) for owner, run in groupby(merged)]
        found = [(owner, n) for owner, n in found if n >= least - long_ and open_[owner]]
        if not found:
            return []
        owners, shared = (np.array(x) for x in zip(*found))
        if long_:
            probes = (lists[len(short):, None] * self.count + owners).ravel()
            at = np.minimum(np.searchsorted(self.pairs, probes), len(self.pairs) - 1)
            shared = shared + (self.pairs[at] == probes).reshape(long_, -1).sum(axis=0)
        return owners[100 * shared >= percent * (size + self.sizes[owners] - shared)].tolist()


def linked_sets(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that join all sets connected by similarity, each set as a child at most once.

    A set already reached needs no second link, so searches only look for sets
    not yet reached.  The lists are built anew whenever half of theirs are.
    """
    open_ = np.ones(len(sets), bool)
    left = indexed = len(sets)
    lists = InvertedLists(sets, np.arange(len(sets)))
    for root in range(len(sets)):
        if not open_[root]:
            continue
        open_[root] = False
        left -= 1
        reached = [root]
        while reached and left:
            if 2 * left < indexed:
                lists, indexed = InvertedLists(sets, np.flatnonzero(open_)), left
            query = reached.pop()
            for other in lists.search(query, sets[query], open_, percent):
                open_[other] = False
                left -= 1
                reached.append(other)
                yield query, other


def candidate_fields(posted: DataFrame) -> DataFrame:
    """Texts that share a signature, directly or through others: node and component.

    ``posted`` has text_id and signatures.
    """
    each = posted.select("text_id", F.explode("signatures").alias("signature"))
    shared = each.groupBy("signature").agg(F.min("text_id").alias("a"), F.max("text_id").alias("last")).where("a < last")
    links = each.join(shared, "signature").where("text_id > a").select("a", F.col("text_id").alias("b"))
    fields = stage(connected_components(links), "fields")
    return fields.unionByName(fields.select(F.col("component").alias("node"), "component").distinct())


def similar_groups(docs: DataFrame, shingle: int = 5, percent: int = 80, block: int = BLOCK) -> DataFrame:
    """The component of every document under links of at least ``percent`` Jaccard similarity.

    Returns doc_id, n_shingles and component_id (the smallest doc_id reachable),
    one row per input row.  Null texts and texts without words have no shingles
    and stay alone; equal texts are always linked.  Other columns are ignored.
    """
    orders = factors(percent)

    def describe(text: bytes | None) -> tuple:
        shingles = shingle_set(text, shingle)
        if not len(shingles):
            return 0, None, []
        return len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), signatures(shingles, orders)

    sets = stage(per_text(docs, describe, "n_shingles long, digest binary, signatures array<bigint>"), "shingles")
    texts = stage(sets.where("digest is not null").groupBy("digest").agg(
        F.min(F.struct("doc_id", "n_shingles", "signatures")).alias("first")).select(
        "digest", F.col("first.doc_id").alias("text_id"), "first.n_shingles", "first.signatures"), "texts")
    fields = candidate_fields(texts)
    links = field_links(docs, texts, fields, shingle, percent, block)
    groups = connected_components(links)
    named = texts.select("digest", "text_id").join(groups, F.col("text_id") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "text_id").alias("component_id"))
    return sets.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def field_links(docs: DataFrame, texts: DataFrame, fields: DataFrame, shingle: int, percent: int,
                block: int) -> DataFrame:
    """Links a, b between similar texts of a field, enough to connect all that are."""
    sizes = (fields.join(texts.select(F.col("text_id").alias("node"), "n_shingles"), "node")
             .groupBy("component").agg(F.ceil(F.sum("n_shingles") / block).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    # A field of several blocks is searched in every pair of them.
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: x != F.col("own")))
    dealt = (fields.join(sizes, "component").withColumn("own", own).select("node", "component", "own",
                                                                           F.explode(others).alias("other"))
             .select("node", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    whole = docs.select(F.col("doc_id").alias("node"), F.col("text").cast("binary").alias("text"))

    def search(field: pa.Table) -> pa.Table:
        nodes, at = np.unique(field["node"].to_numpy(), return_index=True)
        text = field["text"]
        links = list(linked_sets([shingle_set(text[int(i)].as_py(), shingle) for i in at], percent))
        a, b = (nodes[[x[k] for x in links]] if links else nodes[:0] for k in (0, 1))
        return pa.table({"a": a, "b": b})

    kind = fields.schema["node"].dataType.simpleString()
    return dealt.join(whole, "node").groupBy("component", "i", "j").applyInArrow(search, f"a {kind}, b {kind}")


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 90% of their three-word shingles."""
    return similar_groups(read_source(spark, data_dir, "documents"), shingle=3, percent=90)


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: of each group the document with the smallest id stays."""
    others = similar_groups(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others.distinct(), "doc_id", "left_anti").select(docs.columns)
