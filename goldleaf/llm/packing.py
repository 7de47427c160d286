"""Packing documents into training windows of a fixed number of tokens.

Documents arrive one by one.  Whole windows are cut from long ones; each rest
goes to the fill level that keeps the sum of squared counts of partly filled
windows smallest, read off an array with the number of open windows per level.
When a task has seen all its documents, it cuts what its open windows hold to
fill windows to the brim, and deals the last rest out over shorter windows whose
lengths are powers of two.  So nothing is padded.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.sources.tables import read_source

WINDOW = 2048
END_OF_DOCUMENT = 1

# doc_id, first token within the document, token ids, tokens of the document
Piece = tuple[int, int, np.ndarray, int]


# Latin letters, then ASCII marks other than an apostrophe.
LETTERS_THEN_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def as_bytes(ids: list[int]) -> bytes:
    """Token ids as little-endian 32-bit numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class WordTokens(dict):
    """Little-endian 32-bit token ids per word, for a tokenizer as follows.

    White space only parts words, letters are lower-cased and parted from marks,
    and the vocabulary spells words by their bytes.
    """

    def __init__(self, path: str, room: int = 1 << 20):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.room = room

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.room:
            self.clear()
        parts = LETTERS_THEN_MARKS.fullmatch(word)
        if parts and (parts[2] or not word.islower()):
            # Rare words are most often known ones with a capital or a mark.
            value = self[parts[1].lower()] + (self[parts[2]] if parts[2] else b"")
        elif parts:
            spelled = word if word.isascii() else self.spell(word)[0][0]
            value = as_bytes([token.id for token in self.model.tokenize(spelled)])
        else:
            value = as_bytes(self.tokenizer.encode(word, add_special_tokens=False).ids)
        self[word] = value
        return value

    def of(self, text: bytes | None) -> np.ndarray:
        """The ids of a text, then the end-of-document id."""
        # Splitting bytes parts at ASCII white space only, which no token ever spans.
        words = b"\n".join((text or b"").split()).decode("utf-8", "replace").split("\n") if text else []
        return np.frombuffer(b"".join([*map(self.__getitem__, words), as_bytes([END_OF_DOCUMENT])]), "<u4")


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """The tokens of a tokenizer file; words seen stay known to later tasks of a worker."""
    return WordTokens(path)


class SumOfSquares:
    """Online packing of pieces shorter than a window; ``levels[h]`` counts the open windows filled to ``h``."""

    def __init__(self, window: int = WINDOW):
        self.window = window
        self.levels = np.zeros(window + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = {}

    def place(self, piece: Piece) -> list[Piece] | None:
        """Put a piece where it serves best; returns the window if that fills it."""
        size = len(piece[2])
        # Moving a window from level h to h + size changes the sum of squares by twice this.
        change = self.levels[size:] - self.levels[:self.window + 1 - size] + 1.0
        change[-1] -= 0.5  # a full window is no longer open
        change[0] -= 0.5  # a new window leaves no level
        change[1:][self.levels[1:self.window + 1 - size] == 0] = np.inf
        level = int(np.argmin(change))
        window = self.open[level].pop() if level else []
        self.levels[level] -= level > 0
        window.append(piece)
        if level + size == self.window:
            return window
        self.levels[level + size] += 1
        self.open.setdefault(level + size, []).append(window)
        return None

    def drain(self) -> Iterator[list[Piece]]:
        """Close all open windows: fill them up from each other, then use ever shorter ones."""
        rest = [piece for level in sorted(self.open, reverse=True) for window in self.open[level] for piece in window]
        left = sum(len(piece[2]) for piece in rest)
        self.__init__(self.window)
        rest.reverse()
        while left:
            room = min(self.window, 1 << (left.bit_length() - 1))
            left -= room
            window = []
            while room:
                doc, start, ids, total = rest.pop()
                if len(ids) > room:
                    rest.append((doc, start + room, ids[room:], total))
                    ids = ids[:room]
                window.append((doc, start, ids, total))
                room -= len(ids)
            yield window


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """Cut all documents into pieces and pack these into windows without padding.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    Returns per piece doc_id, start (tokens of its document before it), length,
    ids (little-endian 32-bit token ids), doc_tokens, sequence_id and offset
    within the sequence.  Every document ends with an end-of-document token, so a
    null or empty text is one token.  Repeated rows are packed each; other
    columns are ignored.  ``window`` must be a power of two.
    """
    source = docs.select("doc_id", F.col("text").cast("binary").alias("text"))

    def rows(sequence: int, pieces: list[Piece]) -> Iterator[tuple]:
        offset = 0
        for doc, start, ids, total in pieces:
            yield doc, start, len(ids), ids.astype("<u4").tobytes(), total, sequence, offset
            offset += len(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, packer = word_tokens(tokenizer), SumOfSquares(window)
        sequence = TaskContext.get().partitionId() << 36

        def closed() -> Iterator[list[Piece]]:
            for batch in batches:
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = tokens.of(text.as_py())
                    whole = len(ids) - len(ids) % window
                    for start in range(0, whole, window):
                        yield [(doc, start, ids[start:start + window], len(ids))]
                    if whole < len(ids):
                        full = packer.place((doc, whole, ids[whole:].copy(), len(ids)))
                        if full:
                            yield full
            yield from packer.drain()

        made: list[tuple] = []
        for pieces in closed():
            made += rows(sequence, pieces)
            sequence += 1
            if len(made) >= 4096:
                yield as_batch(made)
                made = []
        if made:
            yield as_batch(made)

    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def as_batch(made: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*made)], names)

    return source.mapInArrow(run, f"doc_id {source.schema[0].dataType.simpleString()}, start long, length long, "
                                  "ids binary, doc_tokens long, sequence_id long, offset long")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def word_tokenizer() -> str:
    """The path of the word-based tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into windows of 2048 tokens; the pieces come with checksums."""
    return with_checksums(pack(read_source(spark, data_dir, "documents"), word_tokenizer()))
