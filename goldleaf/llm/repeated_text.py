"""Removing long passages that occur more than once anywhere in the documents.

A byte goes if a string of 400 bytes that covers it starts at a second place too.

1. All windows of 400 bytes are dealt out by content: consecutive windows with
   the same least hash of a 300-byte string form a run, so equal windows always
   meet under the same hash, their anchor.  Only anchors found twice, or in a text with a short period, matter.
2. Runs whose text occurs twice are repeated as a whole.
3. Where runs share an anchor but differ, a suffix array over their texts puts
   equal windows side by side, and comparing neighbours finds them.  Anchors with
   very many different runs are settled window by window, by digest.
4. What the repeated windows of a document cover is cut out of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.llm.suffix_array import suffix_array
from goldleaf.llm.texts import ODD, mixed, stage
from goldleaf.sources.tables import read_source

LENGTH = 400
ANCHOR = 300
# Anchor strings within a window: also the most windows in a run.
WIDTH = LENGTH - ANCHOR + 1
# Windows hashed at a time.
CHUNK = 1 << 17
# Different runs per anchor that go into a suffix array.
MAX_RUNS = 1000
# Symbols that one suffix array is built over, roughly.
MAX_SYMBOLS = 1 << 16

_values = mixed(np.arange(1, 257, dtype=np.uint64) * ODD)
_powers = np.cumprod(np.full(CHUNK + LENGTH, ODD))
_inverses = np.cumprod(np.full(CHUNK + LENGTH, np.uint64(pow(int(ODD), -1, 1 << 64))))


def anchor_hashes(text: bytes) -> np.ndarray:
    """A hash for each string of ANCHOR bytes, by differences of running sums."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_values[np.frombuffer(text, np.uint8)] * _powers[:len(text)])])
    return mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * _inverses[:len(text) - ANCHOR + 1])


def least_in_windows(hashes: np.ndarray) -> np.ndarray:
    """The least of each WIDTH consecutive hashes."""
    size = 1
    while 2 * size <= WIDTH:
        hashes = np.minimum(hashes[:-size], hashes[size:])
        size *= 2
    rest = WIDTH - size
    return np.minimum(hashes[:-rest], hashes[rest:]) if rest else hashes


def window_runs(text: bytes) -> Iterator[tuple[int, int, int, int, bool]]:
    """Anchor, digest, first window and number of windows of every run in a text.

    The last value tells whether the run may repeat windows of its own: its text
    then has a short period, and the anchor string occurs in it again.
    """
    for base in range(0, len(text) - LENGTH + 1, CHUNK):
        chunk = text[base:base + CHUNK + LENGTH - 1]
        hashes = anchor_hashes(chunk)
        least = least_in_windows(hashes)
        own = hashes[:len(least) - 1]
        periodic = np.flatnonzero((least[:-1] == own) & (least[1:] == own))
        starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        anchors = least[starts].view(np.int64).tolist()
        starts = starts.tolist()
        for anchor, start, end in zip(anchors, starts, [*starts[1:], len(least)]):
            for first in range(start, end, WIDTH):
                count = min(WIDTH, end - first)
                digest = xxhash.xxh3_64_intdigest(chunk[first:first + count + LENGTH - 1])
                again = len(periodic) and bool(np.searchsorted(periodic, first) < np.searchsorted(periodic, end))
                yield anchor, digest - (1 << 63), base + first, count, bool(again)


def all_runs(docs: DataFrame) -> DataFrame:
    """The runs of all documents: anchor, digest, start, windows, periodic, doc_id."""
    source = docs.select("doc_id", F.col("text").cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: tuple[list, ...] = ([], [], [], [], [], [])
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = list(window_runs(text.as_py() or b""))
                for column, values in zip(columns, zip(*found)):
                    column += values
                columns[5].extend([doc] * len(found))
                if len(columns[0]) > 100_000:
                    yield rows(columns, batch.column(0).type)
                    columns = ([], [], [], [], [], [])
            yield rows(columns, batch.column(0).type)

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.bool_()]

    def rows(columns: tuple[list, ...], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [*kinds, kind])],
                                          ["anchor", "digest", "start", "windows", "periodic", "doc_id"])

    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(run, f"anchor long, digest long, start long, windows int, periodic boolean, "
                                  f"doc_id {kind}")


def run_texts(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """``runs`` with the bytes that their windows cover."""
    wanted = runs.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "windows", "runs")).alias("wanted"))
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("bytes")).join(wanted, "doc_id")
    run = F.explode("wanted").alias("run")
    # Runs of one document with the same id are the same text, so any of its rows will do.
    return texts.select("doc_id", "bytes", run).select(
        "run.anchor", "doc_id", "run.start", "run.windows", "run.runs",
        F.substring("bytes", F.col("run.start").cast("int") + 1, F.col("run.windows") + LENGTH - 1).alias("bytes"))


def repeated_windows(runs: list[tuple[int, bytes, int]]) -> list[list[int]]:
    """For runs given by anchor, text and number of windows: which windows also occur elsewhere among them.

    All windows of a run hold its anchor string, so it enters the suffix array as
    one symbol, unless a text holds it twice.
    """
    symbols, places = [], []
    anchored: dict[int, list[int] | None] = {}
    for anchor, text, _ in runs:
        at = np.flatnonzero(anchor_hashes(text).view(np.int64) == anchor).tolist()
        known = anchored.setdefault(anchor, [])
        if len(at) != 1:
            anchored[anchor] = None
        elif known is not None:
            known.append(at[0])
    names = {anchor: 258 + k for k, anchor in enumerate(anchored)}
    offsets = {anchor: iter(at) for anchor, at in anchored.items() if at is not None}
    length = {}
    for number, (anchor, text, windows) in enumerate(runs):
        at = next(offsets[anchor]) if anchor in offsets else None
        for window in range(windows):
            places.append((len(symbols) + window, number, window))
            length[len(symbols) + window] = LENGTH if at is None else WIDTH
        if at is None:
            symbols += [byte + 2 for byte in text]
        else:
            symbols += [byte + 2 for byte in text[:at]]
            symbols.append(names[anchor])
            symbols += [byte + 2 for byte in text[at + ANCHOR:]]
        symbols.append(1)
    symbols.append(0)
    repeated = set()
    before, last = -1, None
    for start in suffix_array(symbols):
        if start in length:
            window = symbols[start:start + length[start]]
            if window == last:
                repeated |= {before, start}
            before, last = start, window
    out: list[list[int]] = [[] for _ in runs]
    for start, number, window in places:
        if start in repeated:
            out[number].append(window)
    return out


def by_suffix_array(texts: DataFrame) -> DataFrame:
    """Repeated windows of differing runs with a common anchor: doc_id and start."""
    groups = texts.groupBy("anchor").agg(F.collect_list(F.struct("doc_id", "start", "windows", "bytes")).alias("runs"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> pa.RecordBatch:
            windows = repeated_windows([(anchor, run["bytes"], run["windows"]) for anchor, run in runs])
            pairs = [(run["doc_id"], run["start"] + w) for (_, run), own in zip(runs, windows) for w in own]
            docs, starts = zip(*pairs) if pairs else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(docs, kind), pa.array(starts, pa.int64())], ["doc_id", "start"])

        runs, size = [], 0
        for batch in batches:
            kind = batch.schema.field("runs").type.value_type.field("doc_id").type
            for anchor, members in zip(batch.column(0).to_pylist(), batch.column(1)):
                members = members.as_py()
                runs += [(anchor, run) for run in members]
                size += sum(len(run["bytes"]) - ANCHOR for run in members)
                if size >= MAX_SYMBOLS:
                    yield found()
                    runs, size = [], 0
        if runs:
            yield found()

    kind = texts.schema["doc_id"].dataType.simpleString()
    return groups.mapInArrow(search, f"doc_id {kind}, start long")


def by_digest(texts: DataFrame) -> DataFrame:
    """The same for anchors with very many runs, from a digest of every window."""
    each = (texts.select("doc_id", "start", "bytes", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)).alias("at"))
            .select("doc_id", (F.col("start") + F.col("at")).alias("start"),
                    F.sha2(F.substring("bytes", F.col("at") + 1, F.lit(LENGTH)), 256).alias("window")))
    twice = each.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window")
    return each.join(twice, "window").select("doc_id", "start")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Windows that occur elsewhere too, as doc_id, start and end in bytes; spans may overlap."""
    runs = stage(all_runs(docs), "window-runs")
    anchors = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max("periodic").alias("periodic")).where(
        "n > 1 or periodic").select("anchor")
    runs = stage(runs.join(anchors, "anchor"), "shared-runs")
    texts = runs.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("copies"),
                                                 F.max("periodic").alias("periodic"), F.min(F.struct("doc_id", "start", "windows")).alias("first"))
    texts = stage(texts, "run-texts")
    whole = runs.join(texts.where("copies > 1").select("anchor", "digest"), ["anchor", "digest"]).select(
        "doc_id", "start", (F.col("start") + F.col("windows") + LENGTH - 1).alias("end"))
    # Runs found once may still share windows with others under their anchor, or with themselves.
    open_ = texts.groupBy("anchor").agg(F.count(F.lit(1)).alias("runs"), F.min("copies").alias("fewest"),
                                        F.max("periodic").alias("periodic")).where(
        "fewest = 1 and (runs > 1 or periodic)").select("anchor", "runs")
    differing = stage(run_texts(docs, texts.join(open_, "anchor").select("anchor", "first.*", "runs")), "differing-runs")
    single = by_suffix_array(differing.where(F.col("runs") <= MAX_RUNS)).unionByName(
        by_digest(differing.where(F.col("runs") > MAX_RUNS)))
    return whole.unionByName(single.withColumn("end", F.col("start") + LENGTH))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Cut repeated passages out of all documents.

    Returns doc_id, n_bytes, n_removed, n_spans and kept (the bytes left over, as
    binary since a cut may part a character), one row per input row.  Null and
    empty texts have no bytes; texts under 400 bytes stay whole.  Repeated rows
    repeat each other's text.  Other columns are ignored.
    """
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    joined = docs.select("doc_id", "text").join(spans, "doc_id", "left")
    source = joined.select("doc_id", F.col("text").cast("binary").alias("text"), "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [cut(text.as_py() or b"", own.as_py() or []) for text, own in zip(batch.column(1), batch.column(2))]
            if made:
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*made))],
                                                 ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def cut(text: bytes, spans: list[dict[str, int]]) -> tuple[int, int, int, bytes]:
    """Remove spans from a text: its size, bytes and runs removed, and what is left."""
    kept, done, count = [], 0, 0
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if start > done or not count:
            kept.append(text[done:start])
            count += 1
        done = max(done, end)
    kept.append(text[done:])
    left = b"".join(kept)
    return len(text), len(text) - len(left), count, left


def repeated_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without long passages that occur elsewhere too, as a digest and as text.

    A character that a cut has parted shows as U+FFFD in the text.
    """
    return without_repeats(read_source(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
