"""Which beginnings conversations share: a trie of turns, and what sharing it would save.

The node of a beginning is named by its turns: every turn has two 64-bit hashes
of its place, role and text, and a node's name is all of them combined.  The turns
of a conversation are laid out in columns, COLUMNS to a row, and one ROLLUP over these columns
aggregates the beginnings of every length in the row together; ``grouping_id`` tells their length.  A longer
conversation goes on in further rows, each keyed by the node at which the row before it ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldleaf.llm.ordering import numbered, running
from goldleaf.llm.texts import stage

# Turns laid out side by side.
COLUMNS = 8
WORDS = r"[^\x20\x09-\x0D]+"


def xor(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def hashed_turns(turns: DataFrame) -> DataFrame:
    """Turns in order, with their hashes, words, and the name (``above_a``, ``above_b``) of the node before each.

    ``depth`` counts the turns of a conversation from 1 and ``size`` is their number.
    """
    texts = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumns({
        "content": F.xxhash64("role", F.octet_length("text"), "text"), "other": F.xxhash64("text", F.octet_length("role"), "role"),
        "words": F.regexp_count("text", F.lit(WORDS)).cast("long")})
    placed = numbered(texts, "conv_id", ["turn", "role", "text"], keep=["conv_id", "content", "other", "words"]).select(
        "conv_id", (F.col("position") + 1).alias("depth"), "size", "words",
        F.xxhash64("position", "content").alias("a"), F.xxhash64("other", "position").alias("b"))
    return running(placed, "conv_id", "depth", {"above_a": F.col("a"), "above_b": F.col("b")}, F.bit_xor, xor)


def beginnings(turns: DataFrame, totals: tuple[str, ...] = ()) -> DataFrame:
    """One row per node below the root, from hashed turns.

    Returns the node's name (a, b), that of its parent (above_a, above_b), depth,
    words (of its last turn), conv_id (the smallest member), n_convs, and the sum of
    each column of ``totals`` over the turns that lead to the node.
    """
    slot = F.pmod(F.col("depth") - 1, F.lit(COLUMNS))
    at = [f"t{k}" for k in range(COLUMNS)]

    def of(k: int, value: Column) -> Column:
        return F.max(F.when(slot == k, value))

    rows = turns.groupBy("conv_id", F.floor((F.col("depth") - 1) / COLUMNS).alias("row")).agg(
        of(0, F.struct("above_a", "above_b")).alias("above"),
        *[of(k, F.struct("a", "b", "words")).alias(t) for k, t in enumerate(at)],
        *[of(k, F.col(c)).alias(f"{c}{k}") for c in totals for k in range(COLUMNS)])
    sums = "".join(f", sum({c}{k}) AS {c}{k}" for c in totals for k in range(COLUMNS))
    grouped = rows.sparkSession.sql(f"""
        SELECT above, row, {', '.join(at)}, grouping_id() AS level, min(conv_id) AS conv_id, count(*) AS n_convs{sums}
        FROM {{rows}} GROUP BY above, row, ROLLUP ({', '.join(at)})""", rows=rows)
    # grouping_id has a bit for each column that a row leaves out, the last column lowest.
    length = COLUMNS - F.length(F.replace(F.bin("level"), F.lit("0"), F.lit("")))
    last = F.coalesce(*[F.when(F.col("length") == k + 1, F.col(t)) for k, t in enumerate(at)])

    def name(part: str, until: Column) -> Column:
        return reduce(xor, [F.when(until > k, F.col(t)[part]).otherwise(0) for k, t in enumerate(at)], F.col("above")[f"above_{part}"])

    def total(column: str) -> Column:
        return F.coalesce(*[F.when(F.col("length") == k + 1, F.col(f"{column}{k}")) for k in range(COLUMNS)])

    # A row whose last column is empty stands for conversations that ended before it.
    return (grouped.withColumn("length", F.when(F.col("level") == 0, COLUMNS).otherwise(length)).where("length > 0")
            .withColumn("last", last).where("last is not null").select(
                name("a", F.col("length")).alias("a"), name("b", F.col("length")).alias("b"),
                name("a", F.col("length") - 1).alias("above_a"), name("b", F.col("length") - 1).alias("above_b"),
                (F.col("row") * COLUMNS + F.col("length")).alias("depth"), F.col("last.words").alias("words"), "conv_id",
                "n_convs", *[total(c).alias(c) for c in totals]))


def trie_of(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations, and the node at which each of them ends.

    ``turns`` has conv_id, turn, role and text; a conversation's turns are ordered by
    turn (null first), then role and text.  Null roles and texts count as empty,
    and rows with a null conv_id are left out.  ``conversations`` adds conv_ids that
    may have no turns; repeated ones count once.  Without any there are no nodes.

    Nodes have a, b (their name; 0, 0 is the root), depth, parent_conv_id, conv_id,
    n_convs, n_children, n_leaves and saved_tokens, the words that need no second
    reading if every beginning below the node is read once.  Ends have conv_id, a, b.
    """
    turns = stage(hashed_turns(turns.where("conv_id is not null")), "turns")
    members = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(
        conversations.select("conv_id").where("conv_id is not null"))
    members = stage(members.distinct(), "conversations")
    nodes = stage(beginnings(turns), "beginnings")
    last = turns.where("depth = size").select("conv_id", xor(F.col("a"), F.col("above_a")).alias("a"),
                                              xor(F.col("b"), F.col("above_b")).alias("b"))
    ends = stage(members.join(last, "conv_id", "left").select(
        "conv_id", F.coalesce("a", F.lit(0)).alias("a"), F.coalesce("b", F.lit(0)).alias("b")), "ends")
    children = nodes.groupBy(F.col("above_a").alias("a"), F.col("above_b").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    # A node is known by its smallest member and depth as well, and this pair occurs on one turn only.
    own = nodes.join(children, ["a", "b"], "left").select(
        "conv_id", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("leaves"))
    counted = turns.join(own, ["conv_id", "depth"], "left").na.fill(0, ["saved", "leaves"]).withColumn("back", -F.col("depth"))
    below = running(counted, "conv_id", "back", {"later_saved": F.col("saved"), "later_leaves": F.col("leaves")})
    totals = beginnings(below.select(*turns.columns, (F.col("saved") + F.col("later_saved")).alias("saved_tokens"),
                                     (F.col("leaves") + F.col("later_leaves")).alias("n_leaves")),
                        ("saved_tokens", "n_leaves"))
    tops = stage(totals, "totals")
    none = F.lit(0).cast("long")
    root = members.select("conv_id", F.lit(1).alias("n_convs"), none.alias("saved_tokens"), none.alias("n_leaves")).unionByName(
        tops.where("depth = 1").select(F.lit(None).alias("conv_id"), none.alias("n_convs"), "saved_tokens", "n_leaves")).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("saved_tokens").alias("saved_tokens"),
        F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves")).where("n_convs > 0")
    every = tops.drop("words").unionByName(root.withColumns({
        "a": none, "b": none, "above_a": F.lit(None).cast("long"), "above_b": F.lit(None).cast("long"), "depth": none}))
    parents = every.select(F.col("a").alias("above_a"), F.col("b").alias("above_b"), F.col("conv_id").alias("parent_conv_id"))
    trie = every.join(children, ["a", "b"], "left").join(parents, ["above_a", "above_b"], "left").select(
        "a", "b", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", none).alias("n_children"),
        "n_leaves", "saved_tokens")
    return trie, ends


def end_digests(ends: DataFrame) -> DataFrame:
    """Per node (a, b): SHA-256 of the ids of all conversations that end there, ascending and joined by commas.

    A digest can't be put together from parts, so a node's ids pass through one
    task; they come sorted and none is kept.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for a, b, conv in zip(*(batch[c].to_pylist() for c in ("a", "b", "conv_id"))):
                if (a, b) == node:
                    digest.update(b",%d" % conv)
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (a, b), sha256(b"%d" % conv)
            if done:
                yield rows(done)
        if node:
            yield rows([(*node, digest.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["a", "b", "ends_sha256"])

    return ends.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(
        run, "a long, b long, ends_sha256 string")


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie's nodes with a digest of the conversations that end at each."""
    trie, ends = trie_of(turns, conversations)
    return trie.join(end_digests(ends), ["a", "b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
