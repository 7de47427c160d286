"""Fingerprints of texts: the SIZE smallest hashes of their word shingles.

Such a sketch is a uniform sample of a text's distinct shingles, and the same
hash samples every text.  So two fingerprints tell how much of their texts agree,
and how much of one lies in the other.  Fingerprints of the parts of a text merge
to that of the whole.  All of it is built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.llm.texts import stage

SHINGLE = 5
SIZE = 64
# Hashes have 48 bits: 8 characters each in a fingerprint written as text.
BITS = 48
SPACES = " \t\n\x0b\x0c\r"


def words(text: Column | str) -> Column:
    """The words of a text in lower case; none for null."""
    text = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(SPACES))
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, r"[\x20\x09-\x0D]+"))


def once(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function`` of a value that it may use many times but that is worked out once, as the only element of an array."""
    return F.transform(F.array(value), function)[0]


def shingle_hashes(text: Column | str, shingle: int = SHINGLE) -> Column:
    """A hash for every run of ``shingle`` words; a shorter text is one run, and one without words has none."""
    def hashes(found: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(found) - shingle, F.lit(0)))
        # Words beyond the end of a short text are null, which the hash passes over.
        each = F.transform(starts, lambda at: F.shiftrightunsigned(
            F.xxhash64(*[F.get(found, at + k) for k in range(shingle)]), 64 - BITS))
        return F.when(F.size(found) > 0, each).otherwise(F.array().cast("array<bigint>"))

    return once(words(text), hashes)


def smallest(hashes: Column, size: int = SIZE) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def sketch(text: Column | str, shingle: int = SHINGLE, size: int = SIZE) -> Column:
    """The ``size`` smallest distinct shingle hashes of a text, ascending."""
    return smallest(shingle_hashes(text, shingle), size)


def merged(sketches: DataFrame, keys: list[str], size: int = SIZE) -> DataFrame:
    """One sketch per group of rows, from their column ``sketch``.

    Every task keeps only the smallest hashes of a group before they are shuffled,
    so a group may have any number of parts.  Groups without hashes keep an empty sketch.
    """
    each = sketches.select(*keys, F.explode_outer("sketch").alias("hash")).distinct()
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("hash").asc_nulls_last()))
    return each.withColumn("place", place).where(F.col("place") <= size).groupBy(*keys).agg(
        F.sort_array(F.collect_list("hash")).alias("sketch"))


def sample_of_both(a: Column | str, b: Column | str, size: int) -> Column:
    """The smallest hashes of two texts together: a uniform sample of all their shingles."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column | str, b: Column | str, size: int = SIZE) -> Column:
    """Share of the shingles of either text that are in both (0 to 1; 1 for two texts without words)."""
    return once(sample_of_both(a, b, size), lambda sample: F.when(F.size(sample) == 0, 1.0).otherwise(
        F.size(F.array_intersect(F.array_intersect(sample, a), b)) / F.size(sample)))


def containment(a: Column | str, b: Column | str, size: int = SIZE) -> Column:
    """Share of the shingles of a that are in b too; 1 if a has none, null if a is too small a part of both to tell."""
    return once(F.array_intersect(sample_of_both(a, b, size), a), lambda own: F.when(F.size(a) == 0, 1.0).when(
        F.size(own) > 0, F.size(F.array_intersect(own, b)) / F.size(own)))


def distinct_shingles(own: Column | str, size: int = SIZE) -> Column:
    """How many distinct shingles a text has: exact below ``size``, else from how densely the hashes lie."""
    count = F.size(own).cast("double")
    return F.when(count < size, count).otherwise((size - 1) * float(1 << BITS) / F.try_element_at(own, F.lit(size)))


def as_text(own: Column | str) -> Column:
    """A sketch written as base64."""
    digits = F.array_join(F.transform(own, lambda h: F.lpad(F.hex(h), BITS // 4, "0")), "")
    return F.translate(F.base64(F.unhex(digits)), "\r\n", "")


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of documents and of edited versions, and what they tell of their likeness.

    ``docs`` has doc_id, text, edited (another version of the text) and next_id (a
    document to compare with).  Returns per row doc_id, n_chars, edited_sha256, both
    fingerprints, near_edited (how much the versions agree) and near_next (how much the
    text agrees with the other document's; null if that is not there).  Null texts count
    as empty.  Each doc_id must be unique.  Other columns are ignored.
    """
    empty = F.lit("")
    own = stage(docs.select("doc_id", "next_id", F.char_length(F.coalesce("text", empty)).cast("long").alias("n_chars"),
                            F.sha2(F.coalesce("edited", empty), 256).alias("edited_sha256"), sketch("text").alias("own"),
                            sketch("edited").alias("edited")), "sketches")
    other = own.select(F.col("doc_id").alias("next_id"), F.col("own").alias("other"))
    return own.join(other, "next_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", as_text("own").alias("fingerprint"), as_text("edited").alias("edited_fingerprint"),
        resemblance("own", "edited").alias("near_edited"),
        F.when(F.col("other").isNotNull(), resemblance("own", "other")).alias("near_next"))
