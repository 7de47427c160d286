"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf, the digest of its fields.  Leaves of a language are paired
level by level up to one subroot, and subroots up to the root.

Trees are cut into blocks of HEIGHT levels.  A block is a table row that holds its
nodes in van Emde Boas order: the upper half of the levels comes first, then each
lower subtree, and both are stored in the same way.  So a path through a block
touches few stretches of memory, whatever their size, and a node's place follows
from its number alone.  The roots of blocks are the leaves of the blocks above.
"""

from __future__ import annotations

from functools import lru_cache, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goldleaf.llm.ordering import numbered
from goldleaf.llm.texts import stage

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
# Levels of nodes above the leaves of a block, and its leaves.
HEIGHT = 12
WIDTH = 1 << HEIGHT
DIGEST = 32
# Marks of a proof's entries: which side the sibling is on, if there is one.
LEFT, RIGHT, NONE = b"<", b">", b"-"


def leaf_digest(*fields: Column | str) -> Column:
    """SHA-256 (lower-case hex) of fields, each written as its UTF-8 length, a colon and its text, or ``-`` for null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def parent(*digests: bytes) -> bytes:
    """The node above one or two others, from their digests in hex."""
    return sha256(b"".join(digests).hex().encode()).digest()


@lru_cache
def layout(levels: int) -> np.ndarray:
    """Places in van Emde Boas order of a perfect tree's nodes, counted from its root level by level."""
    if levels == 1:
        return np.zeros(1, np.int64)
    upper, lower = levels // 2, levels - levels // 2
    own, below = layout(upper), layout(lower)
    starts = len(own) + np.arange(1 << upper)[:, None] * len(below)
    return np.concatenate([own, *[(starts + below[(1 << d) - 1:(2 << d) - 1]).ravel() for d in range(lower)]])


class Block:
    """A subtree of ``height`` levels above its leaves, in one run of bytes."""

    def __init__(self, height: int, nodes: bytearray | bytes):
        self.height, self.nodes = height, nodes
        order = layout(height + 1) * DIGEST
        # Byte addresses by level, leaves first.
        self.places = [order[(1 << d) - 1:(2 << d) - 1].tolist() for d in range(height, -1, -1)]

    @classmethod
    def over(cls, leaves: list[bytes], height: int) -> Block:
        block = cls(height, bytearray(DIGEST * ((2 << height) - 1)))
        level = leaves
        for k, places in enumerate(block.places):
            if k:
                level = [parent(*level[i:i + 2]) for i in range(0, len(level), 2)]
            for place, digest in zip(places, level):
                block.nodes[place:place + DIGEST] = digest
        return block

    def root(self) -> bytes:
        return bytes(self.nodes[:DIGEST])

    def proof(self, leaf: int, leaves: int) -> list[bytes]:
        """The siblings met from a leaf to the root, with their marks; ``leaves`` are there in all."""
        out = []
        for places in self.places[:-1]:
            sibling = leaf ^ 1
            if sibling < leaves:
                place = places[sibling]
                out.append((LEFT if sibling < leaf else RIGHT) + self.nodes[place:place + DIGEST])
            else:
                out.append(NONE)
            leaf, leaves = leaf >> 1, (leaves + 1) >> 1
        return out


def folded(digest: bytes, proof: list[bytes]) -> bytes:
    """The root that a leaf and its proof lead to."""
    for step in proof:
        side, sibling = step[:1], step[1:]
        digest = parent(sibling, digest) if side == LEFT else parent(digest, sibling)
    return digest


def levels_over(leaves: int) -> int:
    """Levels of a block: all of them, but only up to the root where a tree has no other block."""
    return HEIGHT if leaves > WIDTH else (leaves - 1).bit_length()


def in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("position") / WIDTH))


def blocks_over(nodes: DataFrame) -> DataFrame:
    """The blocks whose leaves are ``nodes``: tree, position, size and digest as in ``nodes``, and their content.

    ``position`` counts the nodes of a tree on this level and ``size`` is their number.
    """
    def build(group: pa.Table) -> pa.Table:
        group = group.sort_by("position")
        size = group["size"][0].as_py()
        block = Block.over(group["digest"].to_pylist(), levels_over(size))
        return pa.table({"tree": group["tree"][:1], "position": group["block"][:1], "size": [-(-size // WIDTH)],
                         "digest": [block.root()], "leaves": [group.num_rows], "height": [block.height],
                         "nodes": [bytes(block.nodes)]})

    return stage(in_blocks(nodes.select("tree", "position", "size", "digest")).groupBy("tree", "block").applyInArrow(
        build, "tree string, position long, size long, digest binary, leaves long, height long, nodes binary"), "blocks")


def all_blocks(leaves: DataFrame) -> list[DataFrame]:
    """The blocks of all levels, lowest first.  A tree ends at the block that has no other beside it (``size`` 1)."""
    levels = [blocks_over(leaves)]
    while not levels[-1].where("size > 1").isEmpty():
        levels.append(blocks_over(levels[-1].where("size > 1")))
    return levels


def proven(nodes: DataFrame, blocks: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``nodes`` with their ``subroot`` and ``proof`` up to the root.

    ``blocks`` are those above, with their own subroot and proof.
    """
    above = blocks.select("tree", F.col("position").alias("block"), "leaves", "height", "nodes", "subroot", "proof")
    below = in_blocks(nodes).select("tree", "block", F.pmod("position", F.lit(WIDTH)).alias("at"), *[
        F.col(c).alias(f"own_{c}") for c in keep])
    out = T.StructType([*nodes.select(*keep).schema, *T.StructType.fromDDL("subroot binary, proof array<binary>")])

    def retrieve(own: pa.Table, over: pa.Table) -> pa.Table:
        row = over.to_pylist()[0]
        block = Block(row["height"], row["nodes"])
        proofs = [block.proof(at, row["leaves"]) + row["proof"] for at in own["at"].to_pylist()]
        return pa.table({**{c: own[f"own_{c}"] for c in keep}, "subroot": pa.array([row["subroot"]] * len(proofs), pa.binary()),
                         "proof": pa.array(proofs, pa.list_(pa.binary()))})

    return below.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(retrieve, out)


def with_proofs(leaves: DataFrame, levels: list[DataFrame], subroots: DataFrame | None, keep: list[str]) -> DataFrame:
    """Go down from the last blocks to the leaves.  ``subroots`` are the proofs of trees that end below others."""
    node = ["tree", "position", "size", "digest", "leaves", "height", "nodes"]
    above = None
    for blocks in reversed(levels):
        ends = blocks.where("size = 1")
        if subroots is None:
            ends = ends.select(*node, F.col("digest").alias("subroot"), F.array().cast("array<binary>").alias("proof"))
        else:
            ends = ends.join(subroots, "tree").select(*node, F.col("digest").alias("subroot"), "proof")
        above = ends if above is None else ends.unionByName(proven(blocks.where("size > 1"), above, node))
    return proven(leaves, above, keep)


def prove(docs: DataFrame, fields: list[str] = FIELDS, presented: str | None = None) -> DataFrame:
    """Build the manifest of ``docs`` and check every row against it.

    Rows are ordered by lang and doc_id (nulls first), equal ones by their digest.
    ``presented`` names a column with the digest (hex) that someone shows for a row,
    by default the row's own.  Returns per row doc_id, leaf, subroot, root, proof (the
    siblings up to the root, each after its mark), folded_root (what the presented
    digest leads to) and verified.  All digests are hex but for the proof's.  Null and
    empty fields differ, repeated rows are leaves of their own, an empty table gives no
    rows, and columns beyond ``fields`` play no part.
    """
    leaf = F.unhex(leaf_digest(*fields))
    # Null goes before all languages, also before an empty one.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    leaves = stage(numbered(docs.select(tree.alias("tree"), "doc_id", leaf.alias("digest"),
                                        (F.unhex(presented) if presented else leaf).alias("presented")),
                            "tree", ["doc_id", "digest", "presented"]), "leaves")
    levels = all_blocks(leaves)
    subroots = reduce(DataFrame.unionByName, [blocks.where("size = 1") for blocks in levels]).select("tree", "digest")
    tops = stage(numbered(subroots.withColumn("all", F.lit("")), "all", ["tree"]).select(
        F.col("all").alias("tree"), "position", "size", "digest", F.col("tree").alias("of")), "subroots")
    over = all_blocks(tops)
    ends = with_proofs(tops, over, None, ["of"]).select(F.col("of").alias("tree"), F.col("subroot").alias("root"), "proof")
    ends = stage(ends, "subroot-proofs")
    root = ends.select("root").first()
    rows = with_proofs(leaves, levels, ends.select("tree", "proof"), ["doc_id", "digest", "presented"])
    return checked(rows, root["root"] if root else b"")


def checked(rows: DataFrame, root: bytes) -> DataFrame:
    """Fold every presented digest with its proof and compare the outcome with the root."""
    def fold(batches):
        for batch in batches:
            ends = [folded(digest, proof) for digest, proof in zip(batch["presented"].to_pylist(), batch["proof"].to_pylist())]
            yield batch.append_column("folded", pa.array(ends, pa.binary()))

    def text(digest: Column | str) -> Column:
        return F.lower(F.hex(digest))

    out = T.StructType([*rows.schema, T.StructField("folded", T.BinaryType())])
    return rows.mapInArrow(fold, out).select(
        "doc_id", text("digest").alias("leaf"), text("subroot").alias("subroot"), text(F.lit(bytes(root))).alias("root"),
        "proof", text("folded").alias("folded_root"), (F.col("folded") == F.lit(bytes(root))).alias("verified"))


def proof_digest(proof: Column | str = "proof") -> Column:
    """SHA-256 of a proof's siblings, in hex and in order."""
    siblings = F.transform(proof, lambda step: F.lower(F.hex(F.substring(step, 2, DIGEST))))
    return F.sha2(F.array_join(siblings, ""), 256)


def manifest_digests(docs: DataFrame, presented: str | None = None) -> DataFrame:
    """``prove`` with a digest in place of each proof."""
    return prove(docs, presented=presented).select(
        "doc_id", "leaf", "subroot", "root", proof_digest().alias("proof_sha256"), "folded_root", "verified")
