"""Removal of long byte strings that occur more than once in a corpus.

A byte goes if some 400-byte window that covers it also starts anywhere else.
Suffixes at sampled places stand in for all suffixes, as in difference-cover
suffix sorting, but the sample follows the content: each window's place is its
least 24-byte gram, so equal windows have equal places and only one position in
a hundred is looked at.

1. Neighbouring windows with the same place form a run.  If the whole stretch of
   text under a run occurs again, all its windows do.
2. Each different stretch goes on once.  All windows of a run contain a core; if no
   other stretch has it, none of them occurs again.
3. The windows of the few runs left, mostly at the edges of copied passages, are
   compared one by one.

Stretches are compared by 64-bit hashes.  Nothing is grouped by document count:
however often a passage occurs, it is counted before it is sent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.tables import may_be_in
from riskframe.llm.textarrays import SLICE_BYTES, ByteHasher, text_slices
from riskframe.session import materialize, ship_with_tasks

MATCH_BYTES = 400
GRAM_BYTES = 24
# Windows that begin at least this far before their place share other bytes than those that begin later.
REACH = (MATCH_BYTES - GRAM_BYTES) // 2
_PLACE_BITS = np.uint64(24)


def sliding_least(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring keys, in two passes over blocks of that width."""
    n = len(keys)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = keys
    blocks = padded.reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(onward[: n - width + 1], upto[width - 1 : n])


def places(grams: np.ndarray) -> np.ndarray:
    """For each window, the position of its least gram, the leftmost among equal ones."""
    width, step = MATCH_BYTES - GRAM_BYTES + 1, (1 << int(_PLACE_BITS)) - MATCH_BYTES
    out = []
    for at in range(0, len(grams) - width + 1, step):  # positions within a step fit into the lower bits
        part = grams[at : at + step + width - 1]
        keys = ((part >> _PLACE_BITS) << _PLACE_BITS) | np.arange(len(part), dtype=np.uint64)
        out.append((sliding_least(keys, width) & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64) + at)
    return np.concatenate(out)


def window_runs(hasher: ByteHasher, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, first window, windows, core, stretch) of all runs in the texts that the hasher holds."""
    n = int(offsets[-1])
    if n < MATCH_BYTES:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    at = np.arange(n - GRAM_BYTES + 1)
    place = places(hasher.hashes(at, at + GRAM_BYTES))
    start = np.arange(len(place))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(place)]
    inside = start + MATCH_BYTES <= offsets[text + 1]
    start, text, place = start[inside], text[inside], place[inside]
    early = place - start >= REACH
    changed = (place[1:] != place[:-1]) | (text[1:] != text[:-1]) | (early[1:] != early[:-1])
    new = np.flatnonzero(np.concatenate(([True], changed))) if len(start) else np.zeros(0, np.int64)
    count = np.diff(new, append=len(start))
    first, place, early, text = start[new], place[new], early[new], text[new]
    core = hasher.hashes(np.where(early, place - REACH, place), np.where(early, place + GRAM_BYTES, place + MATCH_BYTES - REACH + 1))
    return text, first - offsets[text], count, core, hasher.hashes(first, first + count - 1 + MATCH_BYTES)


def pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(start, bytes, offsets) of a slice, whose one text is cut if it is long; every window lies in one piece.

    A run may end at a cut.  Its windows are still found, as they keep their places and cores.
    """
    if len(offsets) > 2:
        yield 0, data, offsets
        return
    for at in range(0, max(len(data) - MATCH_BYTES + 1, 1), SLICE_BYTES):
        part = data[at : at + SLICE_BYTES + MATCH_BYTES - 1]
        yield at, part, np.array([0, len(part)])


def _runs(docs: DataFrame) -> DataFrame:
    """All runs of (key, text): key, first, n, core, stretch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ByteHasher()
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                for at, part, bounds in pieces(data, offsets):
                    hasher.load(part)
                    text, first, n, core, stretch = window_runs(hasher, bounds)
                    yield pa.record_batch(
                        [batch.column(0).take(pa.array(text + row)), pa.array(first + at, pa.int32()), pa.array(n, pa.int32()),
                         pa.array(core.view(np.int64)), pa.array(stretch.view(np.int64))], names=["key", "first", "n", "core", "stretch"])

    return docs.select("key", "text").mapInArrow(run, "key long, first int, n int, core long, stretch long")


def _windows(texts: DataFrame) -> DataFrame:
    """(hash, key, first, known) of every window in the runs of (key, text, runs)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ByteHasher()
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                wanted = batch.column(2).slice(row, len(offsets) - 1)
                runs = wanted.flatten()
                first, n = runs.field("first").to_numpy(), runs.field("n").to_numpy()
                begin = first + np.repeat(offsets[:-1], wanted.value_lengths().to_numpy())
                for at, part, _ in pieces(data, offsets):
                    hasher.load(part)
                    low = np.maximum(begin, at)
                    count = np.maximum(np.minimum(begin + n, at + len(part) - MATCH_BYTES + 1) - low, 0)
                    each = np.repeat(np.arange(len(n)), count)
                    start = low[each] + np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
                    text = np.searchsorted(offsets, start, side="right") - 1
                    yield pa.record_batch(
                        [pa.array(hasher.hashes(start - at, start - at + MATCH_BYTES).view(np.int64)), batch.column(0).take(pa.array(text + row)),
                         pa.array(start - offsets[text], pa.int32()), runs.field("known").take(pa.array(each))], names=["hash", "key", "first", "known"])

    return texts.mapInArrow(run, "hash long, key long, first int, known boolean")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Runs (key, first, n) of windows of (key, text) that occur more than once."""
    runs = materialize(_runs(docs), "window-runs")
    example = F.min(F.struct("key", "first")).alias("example")
    stretches = materialize(runs.groupBy("stretch", "core", "n").agg(F.count(F.lit(1)).alias("times"), example), "stretches")
    copied = runs.join(stretches.where("times > 1").select("stretch", "core", "n"), ["stretch", "core", "n"], "left_semi").select("key", "first", "n")

    shared = stretches.groupBy("core").agg(F.count(F.lit(1)).alias("stretches")).where("stretches > 1").select("core")
    open_runs = stretches.join(shared, "core", "left_semi").select("example.key", "example.first", "n", (F.col("times") > 1).alias("known"))
    wanted = open_runs.groupBy("key").agg(F.collect_list(F.struct("first", "n", "known")).alias("runs"))
    wanted = materialize(wanted, "open-runs")
    texts = docs.where(may_be_in(wanted.select("key"))(F.col("key")))
    windows = materialize(_windows(texts.join(wanted, "key").select("key", "text", "runs")), "open-windows")
    again = windows.groupBy("hash").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("hash")
    edges = windows.where("NOT known").join(again, "hash", "left_semi").select("key", "first", F.lit(1).alias("n"))
    return copied.union(edges)


def merged_runs(runs: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    """(begin, end) of the maximal stretches of bytes that runs of windows (first, n) cover, in order."""
    if not runs.is_valid:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first, n = (runs.values.field(f).to_numpy().astype(np.int64) for f in ("first", "n"))
    order = np.argsort(first)
    begin, end = first[order], np.maximum.accumulate((first + n - 1 + MATCH_BYTES)[order])
    new = np.append(True, begin[1:] > end[:-1])
    return begin[new], end[np.append(new[1:], True)]


def repeat_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: n_bytes, n_removed, n_spans (maximal removed runs) and a SHA-256 of the bytes that stay.

    Texts are taken as UTF-8, null ones as empty, and no match crosses documents.
    A repeated row is another document, so it removes whatever is long enough in both.
    """
    ship_with_tasks()
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(F.col(id_col), text).alias("key"))
    marks = repeated_windows(keyed.select("key", "text")).groupBy("key").agg(F.collect_list(F.struct("first", "n")).alias("runs"))
    marks = materialize(marks, "repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for content, runs in zip(batch.column(1), batch.column(2), strict=True):
                data = np.frombuffer(content.as_buffer(), np.uint8)
                begin, end = merged_runs(runs)
                hashed = hashlib.sha256()
                for a, b in zip(np.append(0, end), np.append(begin, len(data)), strict=True):
                    hashed.update(data[a:b])
                sizes.append(len(data))
                removed.append(int((end - begin).sum()))
                spans.append(len(begin))
                kept.append(hashed.hexdigest())
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.string())],
                                  names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    kind = docs.schema[id_col].dataType.simpleString()
    tested = keyed.withColumn("maybe", may_be_in(marks.select("key"))(F.col("key")))
    marked = tested.where("maybe").join(marks, "key", "left").select("id", "text", "runs")
    report = marked.union(tested.where("NOT maybe").select("id", "text", F.lit(None).cast(marks.schema["runs"].dataType)))
    return report.mapInArrow(cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string").withColumnRenamed("id", id_col)
