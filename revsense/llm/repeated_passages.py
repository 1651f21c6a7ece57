"""Removing passages that an earlier document already holds, byte by byte."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revsense.llm.corpus import read_corpus
from revsense.llm.word_hashes import hash_windows, slices
from revsense.session import materialize, work_dir

LENGTH = 50
#: Neighbouring windows with the same least hash among their strings of this many bytes form a run.
ANCHOR = 18
#: Only text that repeats itself has longer runs; they are cut.
LONGEST_RUN = 60
#: Hashes are compared in this many slices, one after the other, so that only one slice is on disk for a shuffle.
SLICES = 2

# A place is one number: some bits of the text's checksum (rows may repeat a doc_id), the first window and the number of windows.
_COUNT_BITS, _AT_BITS = 6, 34
_TEXT_MASK = (1 << (63 - _COUNT_BITS - _AT_BITS)) - 1


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


def _tags(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.array([zlib.crc32(data[a:b]) & _TEXT_MASK for a, b in zip(offsets[:-1], offsets[1:], strict=True)], np.int64)


def _batches(names: list[str], *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    for k in range(0, len(columns[0]), 200_000):
        yield pa.RecordBatch.from_arrays([pa.array(c[k:k + 200_000]) for c in columns], names)


def _in_slices(find: Callable[[int], DataFrame], folder: str) -> DataFrame:
    """The rows found in all slices of the hashes; each slice is written before the next one is begun."""
    return reduce(DataFrame.union, [materialize(find(part), f"{folder}/{part}") for part in range(SLICES)])


def _in_slice(hashes: np.ndarray, part: int) -> np.ndarray:
    return hashes % np.uint64(SLICES) == part


def _runs(batches: Iterable[pa.RecordBatch], part: int) -> Iterator[pa.RecordBatch]:
    """Cut the windows of each text into runs: the least hash they share (in this slice), a hash of all their bytes, and their place."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for row, end, data, offsets in slices(batch.column(1)):
            if len(data) < LENGTH:
                continue
            least = _least(hash_windows(data, ANCHOR), LENGTH - ANCHOR + 1)
            places = np.arange(len(least))
            owner = np.searchsorted(offsets, places, "right") - 1
            whole = places + LENGTH <= offsets[owner + 1]
            changes = np.r_[True, (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])]
            since = places - np.maximum.accumulate(np.where(changes, places, 0))
            starts = np.flatnonzero(whole & (since % LONGEST_RUN == 0))
            if not len(starts):
                continue
            contents = np.add.reduceat(np.where(whole, hash_windows(data, LENGTH), np.uint64(0)), starts)
            counts = np.add.reduceat(whole.astype(np.int64), starts)
            own = _in_slice(least[starts], part)
            starts, contents, counts = starts[own], contents[own], counts[own]
            owner = owner[starts]
            place = (((_tags(data, offsets)[owner] << _AT_BITS) | (starts - offsets[owner])) << _COUNT_BITS) | counts
            yield from _batches(["anchor", "content", "doc_id", "place"], least[starts].view(np.int64), contents.view(np.int64), ids[row:end][owner], place)


def _own(places: list[int] | None, tag: int) -> tuple[np.ndarray, np.ndarray]:
    """First windows and window counts of the places that belong to the text with this tag."""
    places = np.array(places or [], np.int64)
    places = places[places >> (_AT_BITS + _COUNT_BITS) == tag]
    return (places >> _COUNT_BITS) & ((1 << _AT_BITS) - 1), places & ((1 << _COUNT_BITS) - 1)


def _windows(batches: Iterable[pa.RecordBatch], part: int) -> Iterator[pa.RecordBatch]:
    """Every single window of the runs to be compared whose hash is in this slice, with the hash."""
    for batch in batches:
        listed = batch.column(2).to_pylist()
        for row, end, data, offsets in slices(batch.column(1)):
            hashes = hash_windows(data, LENGTH) if len(data) >= LENGTH else np.zeros(0, np.uint64)
            at, owners, places = [], [], []
            for i, tag in enumerate(_tags(data, offsets).tolist()):
                starts, counts = _own(listed[row + i], tag)
                inside = np.repeat(starts - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum()) if len(starts) else starts
                at.append(inside + offsets[i])
                owners.append(np.full(len(inside), row + i))
                places.append((((tag << _AT_BITS) | inside) << _COUNT_BITS) | 1)
            at, owners, places = (np.concatenate(x) for x in (at, owners, places))
            own = _in_slice(hashes[at], part)
            at, owners, places = at[own], owners[own], places[own]
            yield from _batches(["window", "doc_id", "place"], hashes[at].view(np.int64), batch.column(0).to_numpy()[owners], places)


def _cut(data: bytes, *places: list[int] | None) -> tuple[bytes, int, int]:
    """What is left of the data, and the number of removed bytes and runs."""
    change = np.zeros(len(data) + 1, np.int64)
    for listed in places:
        starts, counts = _own(listed, zlib.crc32(data) & _TEXT_MASK)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + counts + LENGTH - 1, -1)
    gone = np.cumsum(change)[:len(data)] > 0
    runs = int((np.diff(np.r_[False, gone].astype(np.int8)) == 1).sum())
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), runs


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [(x or "").encode() for x in batch.column(1).to_pylist()]
        cut = [_cut(*row) for row in zip(texts, batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array([len(t) for t in texts], pa.int64()), pa.array([c[1] for c in cut], pa.int64()),
            pa.array([c[2] for c in cut], pa.int64()), pa.array([c[0] for c in cut], pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def repeated_runs(docs: DataFrame, folder: str) -> DataFrame:
    """Per document, the runs that an earlier document holds whole (``gone``) and those that it may hold in part (``open``).

    Equal windows have equal anchors. So a run can only share windows with runs
    of its anchor, and if all of these have the same content, the first
    document with it decides for the others.
    """
    same_anchor, same_content = Window.partitionBy("anchor"), Window.partitionBy("anchor", "content")

    def judged(part: int) -> DataFrame:
        runs = docs.select("doc_id", "text").mapInArrow(lambda batches: _runs(batches, part), "anchor long, content long, doc_id long, place long")
        return (runs.repartition("anchor").withColumn("later", F.col("doc_id") > F.min("doc_id").over(same_content))
                .withColumn("differs", (F.min("content").over(same_anchor) < F.max("content").over(same_anchor))
                            & (F.min("doc_id").over(same_anchor) < F.max("doc_id").over(same_anchor)))
                .where("later or differs").select("doc_id", "place", "later"))

    return _in_slices(judged, folder).groupBy("doc_id").agg(F.collect_list(F.when(F.col("later"), F.col("place"))).alias("gone"),
                                                            F.collect_list(F.when(~F.col("later"), F.col("place"))).alias("open"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte within a 50-byte string that an earlier document holds too.

    Documents are ordered by doc_id, and strings are judged on the input, so
    the first document with a passage keeps it. Null texts are empty. Rows
    that repeat a doc_id are judged one by one and never against each other;
    rows without a doc_id stay as they are. Returns doc_id, n_bytes, n_removed,
    n_spans (maximal removed runs) and kept (the remaining bytes, which may cut
    a character).
    """
    known = docs.where("doc_id is not null").select("doc_id", "text")
    folder = work_dir(docs.sparkSession, "repeats")
    runs = materialize(repeated_runs(known, f"{folder}/judged"), f"{folder}/runs")
    compared = runs.where(F.size("open") > 0).select("doc_id", "open")

    def repeated(part: int) -> DataFrame:
        windows = (known.join(compared, "doc_id").select("doc_id", "text", "open")
                   .mapInArrow(lambda batches: _windows(batches, part), "window long, doc_id long, place long"))
        return windows.withColumn("first", F.min("doc_id").over(Window.partitionBy("window"))).where("doc_id > first").select("doc_id", "place")

    parts = _in_slices(repeated, f"{folder}/windows").groupBy("doc_id").agg(F.collect_list("place").alias("parts"))
    unknown = docs.where("doc_id is null").select("doc_id", "text", F.lit(None).cast("array<long>").alias("gone"), F.lit(None).cast("array<long>").alias("parts"))
    marked = known.join(runs.select("doc_id", "gone"), "doc_id", "left").join(parts, "doc_id", "left").union(unknown)
    return marked.mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def corpus_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove the passages of every document that an earlier one already holds."""
    done = remove_repeats(read_corpus(spark, tables_dir, "documents"))
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
