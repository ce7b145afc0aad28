"""Remove passages of many words that stand more than once in the corpus.

To find equal windows without comparing all of them, short stretches of words
("anchors") are hashed at a few places of every period only. The places form a
difference cover: wherever two equal windows lie, some offset puts both on a place of
the cover, so they share an anchor. Windows that hold a repeated anchor are then hashed
whole and compared.

The texts are kept in slices of a few MB. A slice sends each of its hashes once, however
often it occurs there, and gets back one bit for each: whether it occurs elsewhere or
again. A passage that fills a third of the corpus thus costs one hash for each slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.llm import text_arrays as arrays
from skyledger.llm.decontamination import gathered
from skyledger.sources.tables import materialize

#: By period: any two places have an offset below the period that moves both onto these places.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}

SLICE_BYTES = 2 << 20
#: Text for each group of hashes, about a million of them.
ANCHOR_BUCKET_BYTES, WINDOW_BUCKET_BYTES = 32 << 20, 8 << 20

SENT = "bucket int, slice long, hashes binary, again binary"
FOUND = "slice long, bucket int, bits binary"


def period_for(length: int) -> int:
    """The longest period that leaves anchors of at least a third of a window's words."""
    return max(p for p in COVERS if p == 1 or length - p + 1 >= max(2, length // 3))


class Words(NamedTuple):
    """The words of a slice: where each one lies, its hash, and the first and last place (exclusive) of its text's words."""

    data: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    values: np.ndarray
    first: np.ndarray
    last: np.ndarray


def _words(table: pa.Table, column: str) -> Words:
    large = pa.large_string()
    texts = pc.binary_join_element_wise(table[column].cast(large).fill_null(""), pa.scalar("", large), pa.scalar("\n", large))  # no word touches the next text
    piece = next(arrays.slices(texts, 1 << 62))
    rows, starts, ends = arrays.words(piece.data, piece.offsets, arrays.PRINTED)
    bounds = np.searchsorted(rows, np.arange(table.num_rows + 1))
    return Words(piece.data, rows, starts, ends, arrays.word_values(piece.data, starts, ends), bounds[:-1][rows], bounds[1:][rows])


class Hashes(NamedTuple):
    """Stretches of words, by place: the number of each one's hash, and the distinct hashes in the order in which they are sent."""

    places: np.ndarray
    number: np.ndarray
    known: np.ndarray
    again: np.ndarray
    bucket: np.ndarray
    order: np.ndarray


def _hashes(words: Words, places: np.ndarray, length: int, buckets: int) -> Hashes:
    known, number = arrays.numbered(arrays.mixed(arrays.PrefixHash(words.values).of(places, places + length)))
    one = np.empty(len(known), np.int64)
    one[number] = places
    # Another hash picks the bucket, so that more bits are compared the larger the corpus.
    other = arrays.mixed(arrays.PrefixHash(arrays.mixed(~words.values)).of(one, one + length))
    bucket = ((other >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
    return Hashes(places, number, known, np.bincount(number, minlength=len(known)) > 1, bucket, np.argsort(bucket, kind="stable"))


def _anchors(words: Words, length: int, buckets: int) -> Hashes:
    period = period_for(length)
    on_cover = np.zeros(period, bool)
    on_cover[list(COVERS[period])] = True
    place, size = np.arange(len(words.rows)), length - period + 1
    return _hashes(words, np.flatnonzero(on_cover[(place - words.first) % period] & (place + size <= words.last)), size, buckets)


def _near(marked: np.ndarray, before: int, after: int) -> np.ndarray:
    """Places with a marked one among the ``before`` places ahead of them, themselves, and the ``after`` places behind them."""
    count = np.concatenate([[0], np.cumsum(marked)])
    place = np.arange(len(marked))
    return count[np.minimum(place + after + 1, len(marked))] > count[np.maximum(place - before, 0)]


def _windows(words: Words, anchors: Hashes, repeated: np.ndarray, length: int, buckets: int) -> Hashes:
    marked = np.zeros(len(words.rows), bool)
    marked[anchors.places[repeated[anchors.number]]] = True
    inside = np.arange(len(marked)) + length <= words.last
    return _hashes(words, np.flatnonzero(_near(marked, 0, period_for(length) - 1) & inside), length, buckets)


def _messages(slice_id: int, hashes: Hashes) -> pa.RecordBatch:
    """One row for each bucket that gets hashes of the slice."""
    present, cuts = np.unique(hashes.bucket[hashes.order], return_index=True)
    sent, again = np.split(hashes.known[hashes.order], cuts[1:]), np.split(hashes.again[hashes.order], cuts[1:])
    rows = range(len(present))
    return pa.RecordBatch.from_arrays([
        pa.array(present, pa.int32()), pa.array([slice_id] * len(present), pa.int64()),
        pa.array([sent[i].tobytes() for i in rows], pa.binary()), pa.array([np.packbits(again[i]).tobytes() for i in rows], pa.binary())],
        ["bucket", "slice", "hashes", "again"])


def _repeated(hashes: Hashes, answers: list[dict]) -> np.ndarray:
    """Whether each distinct hash is repeated, from the bits that came back. A bucket without repeats sends none."""
    found = np.zeros(len(hashes.known), bool)
    bucket = hashes.bucket[hashes.order]
    for answer in answers:
        own = hashes.order[np.searchsorted(bucket, answer["bucket"]):np.searchsorted(bucket, answer["bucket"], "right")]
        found[own] = np.unpackbits(np.frombuffer(answer["bits"], np.uint8), count=len(own))
    return found


def _compare(group: pa.Table) -> pa.Table:
    """Find the hashes of a bucket that several slices sent, or one slice holds twice."""
    sent = [np.frombuffer(x.as_buffer(), np.uint64) for x in group["hashes"]]
    again = [np.unpackbits(np.frombuffer(x.as_buffer(), np.uint8), count=len(h)) for x, h in zip(group["again"], sent)]
    _, number = arrays.numbered(np.concatenate(sent))
    times = np.bincount(number) + np.bincount(number, np.concatenate(again))
    bits = [np.packbits(x) for x in np.split(times[number] > 1, np.cumsum([len(h) for h in sent])[:-1])]
    some = [i for i, x in enumerate(bits) if x.any()]
    picked = group.select(["slice", "bucket"]).take(pa.array(some, pa.int64()))
    return picked.append_column("bits", pa.array([bits[i].tobytes() for i in some], pa.binary()))


def _pack(column: str, limit: int) -> Callable:
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in gathered(batches, column, limit):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as out:
                out.write_table(table)
            yield pa.RecordBatch.from_arrays([pa.array([table[column].nbytes], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                                             ["bytes", "data"])
    return packed


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table, list[list[dict]]]]:
    """A slice's number, its rows, and the answers to each round of its hashes."""
    for batch in batches:
        for i in range(batch.num_rows):
            table = pa.ipc.open_stream(batch.column("data")[i].as_buffer()).read_all()
            yield batch.column("slice")[i].as_py(), table, [batch.column(n)[i].as_py() or [] for n in batch.schema.names if n.startswith("answers")]


def _texts(words: Words, kept: np.ndarray, rows: int) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    of, starts, stops = words.rows[kept], words.starts[kept], words.ends[kept] + 1
    stops[np.append(of[1:] != of[:-1], True)[:len(of)]] -= 1  # no space after a text's last word
    edges = np.zeros(len(words.data) + 1, np.int8)
    edges[starts] += 1
    edges[stops] -= 1
    data = words.data.copy()
    data[words.ends] = 32
    sizes = np.bincount(of, stops - starts, minlength=rows).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), rows, [
        None, pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)), pa.py_buffer(data[np.cumsum(edges[:-1], dtype=np.int8).astype(bool)])])


def remove_repeated_passages(docs: DataFrame, text: str = "text", length: int = 35, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Cut every word out of the texts that lies in a window of ``length`` words standing more than once.

    Words are what white space separates, taken unchanged. All occurrences of a window go,
    within one text too; windows are judged on the input, not on what is left. Added
    columns: ``n_words``, ``n_removed`` and ``kept`` (the other words, joined by single
    spaces). A NULL text has no words. Rows are never merged: equal texts of at least
    ``length`` words lose all of them. Other columns pass through.
    """
    spark = docs.sparkSession
    names = [f"c{i}" for i in range(len(docs.columns))]  # names with dots or other letter case pass safely
    column = names[[n.lower() for n in docs.columns].index(text.lower())]
    packed = docs.toDF(*names).mapInArrow(_pack(column, slice_bytes), "bytes long, data binary")
    slices = materialize(packed.select(F.monotonically_increasing_id().alias("slice"), "bytes", "data"), "slices")
    size = slices.agg(F.sum("bytes")).first()[0] or 0
    anchor_buckets, window_buckets = size // ANCHOR_BUCKET_BYTES + 1, size // WINDOW_BUCKET_BYTES + 1

    def send_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, table, _ in _unpacked(batches):
            yield _messages(number, _anchors(_words(table, column), length, anchor_buckets))

    def send_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, table, (answers,) in _unpacked(batches):
            words = _words(table, column)
            anchors = _anchors(words, length, anchor_buckets)
            yield _messages(number, _windows(words, anchors, _repeated(anchors, answers), length, window_buckets))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, table, (of_anchors, of_windows) in _unpacked(batches):
            words = _words(table, column)
            gone = np.zeros(len(words.rows), bool)
            if of_windows:
                anchors = _anchors(words, length, anchor_buckets)
                windows = _windows(words, anchors, _repeated(anchors, of_anchors), length, window_buckets)
                gone[windows.places[_repeated(windows, of_windows)[windows.number]]] = True
                gone = _near(gone, length - 1, 0)
            counts = [np.bincount(words.rows[x], minlength=table.num_rows) for x in (slice(None), gone)]
            out = table
            for name, values in zip(["n_words", "n_removed", "kept"], [*map(pa.array, counts), _texts(words, ~gone, table.num_rows).cast(pa.string())]):
                out = out.append_column(name, values)
            yield from out.to_batches()

    def answers(sent: DataFrame, name: str) -> DataFrame:
        found = materialize(sent.groupBy("bucket").applyInArrow(_compare, FOUND), "repeats")
        return found.groupBy("slice").agg(F.collect_list(F.struct("bucket", "bits")).alias(name))

    of_anchors = answers(slices.select("slice", "data").mapInArrow(send_anchors, SENT), "answers_anchors")
    of_windows = answers(slices.join(of_anchors, "slice").select("slice", "data", "answers_anchors").mapInArrow(send_windows, SENT), "answers_windows")
    added = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())]
    schema = T.StructType([*[T.StructField(n, f.dataType) for n, f in zip(names, docs.schema.fields)], *added])
    left = slices.join(of_anchors, "slice", "left").join(of_windows, "slice", "left").select("slice", "data", "answers_anchors", "answers_windows")
    taken = {f.name for f in added}
    return left.mapInArrow(cut, schema).select(*[F.col(n).alias(c) for n, c in zip(names, docs.columns) if c.lower() not in taken], *[f.name for f in added])
