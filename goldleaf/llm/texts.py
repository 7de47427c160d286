"""What the text operators share: staged tables, text batches and word hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from goldleaf.sources.storage import new_workspace


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage: what follows never repeats the work before it, also
    when executors are lost.
    """
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def per_text(docs: DataFrame, function: Callable[[bytes | None], tuple], schema: str) -> DataFrame:
    """One row per document: its ``doc_id`` and what ``function`` makes of its text.

    The text comes as UTF-8 bytes (None where it is null).  ``schema`` declares
    the columns after ``doc_id``.
    """
    source = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    out = T.StructType([source.schema[0], *T.StructType.fromDDL(schema)])
    types = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = [function(text) for text in batch.column(1).to_pylist()]
                made = [pa.array(column, field.type) for column, field in zip(zip(*rows), list(types)[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0), *made], types.names)

    return source.mapInArrow(run, out)


class WordHashes(dict):
    """64-bit hashes of words, the same on every machine; frequent words are kept."""

    def __init__(self, room: int = 1 << 19):
        super().__init__()
        self.room = room

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.room:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can be used alone."""
    values = (values ^ (values >> np.uint64(32))) * ODD
    values = (values ^ (values >> np.uint64(29))) * ODD
    return values ^ (values >> np.uint64(32))


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, from the words' hashes."""
    count = len(words) - size + 1
    if count <= 0:
        return words[:0]
    total = words[:count]
    for k in range(1, size):
        total = total * ODD + words[k:k + count]
    return mixed(total)
