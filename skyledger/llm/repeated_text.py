"""Remove long byte strings that already occur earlier in the corpus.

A string of ``length`` bytes is a repeat if the same bytes also start earlier: in a
document with a smaller key, or earlier in the same one. To compare all strings of a
corpus without moving each of them, every one is filed under the smallest hash among
its short substrings. Equal strings get equal hashes wherever they stand, and
neighbouring strings mostly share theirs, so that a run of them travels as one piece
of text. Pieces with one hash meet in one task, which sorts the suffixes of those
whose hash occurs twice. A task sends equal pieces of its own documents once only,
which keeps any group as small as the number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.llm import text_arrays as arrays
from skyledger.llm.columns import kept_columns, map_in_arrow, text_of, with_unique_key
from skyledger.llm.decontamination import gathered
from skyledger.llm.suffixes import sort_suffixes

#: Bytes of the substrings whose hashes file a string.
GRAM = 12
SLICE_BYTES = 2 << 20
#: Text of the documents for each group of pieces.
BUCKET_BYTES = 3 << 20

#: ``pieces`` are sent, ``texts`` of them with their text. ``packed`` holds the arrays of ``_unpacked`` and the texts, compressed.
PIECES = "bucket int, pieces int, texts int, bytes int, packed binary"


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of the ranges, one range after another."""
    ends = np.cumsum(lengths)
    places = np.arange(ends[-1] if len(ends) else 0, dtype=np.int32)
    places += np.repeat((starts - ends + lengths).astype(np.int32), lengths)
    return places


def _first_copies(data: np.ndarray, hashes: arrays.PrefixHash, starts: np.ndarray, lengths: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """For each piece of text the piece of lowest ``rank`` with the same bytes."""
    whole = arrays.mixed(hashes.of(starts, starts + lengths) + lengths.astype(np.uint64))
    order = np.lexsort((rank, whole))
    new = np.diff(whole[order], prepend=~whole[order[:1]]) != 0
    first = np.empty(len(starts), np.int64)
    first[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    copy = np.flatnonzero(first != np.arange(len(starts)))
    same = np.zeros(len(copy), bool)
    fits = lengths[copy] == lengths[first[copy]]
    some = copy[fits]
    if len(some):
        differ = data[_ranges(starts[some], lengths[some])] != data[_ranges(starts[first[some]], lengths[some])]
        same[fits] = ~np.logical_or.reduceat(differ, np.cumsum(lengths[some]) - lengths[some])
    first[copy[~same]] = copy[~same]  # equal hashes of different bytes
    return first


def _cut(data: np.ndarray, hashes: arrays.PrefixHash, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of all texts: start, number of strings that start in it, the hash they are filed under, and whether that occurs twice in it."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32), np.zeros(0, bool)
    starts = np.arange(len(data) - GRAM + 1)
    grams = lowest = (arrays.mixed(hashes.of(starts, starts + GRAM)) >> np.uint64(32)).astype(np.uint32)
    wanted, span = length - GRAM + 1, 1
    while span < wanted:
        step = min(span, wanted - span)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        span += step
    outside = np.zeros(len(data) + 1, np.int32)  # strings that would reach into the next text
    np.add.at(outside, np.maximum(offsets[:-1], offsets[1:] - length + 1), 1)
    np.add.at(outside, offsets[1:], -1)
    inside = np.cumsum(outside)[:len(lowest)] == 0
    change = np.ones(len(lowest), bool)
    change[1:] = (lowest[1:] != lowest[:-1]) | (inside[1:] != inside[:-1])
    begins = np.flatnonzero(change)
    strings = np.diff(np.append(begins, len(lowest)))
    own = inside[begins]
    begins, strings = begins[own], strings[own]
    # One substring accounts for a whole piece unless the first and the last string have theirs at different places.
    views = np.lib.stride_tricks.sliding_window_view(grams, wanted)
    first, last = begins + views[begins].argmin(axis=1), begins + strings - 1
    last = last + wanted - 1 - views[last][:, ::-1].argmin(axis=1)
    return begins, strings, lowest[begins], first != last


def _send(length: int, buckets: int):
    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", 6)
        for table in gathered(batches, "_text", SLICE_BYTES):
            keys = table["_id"].to_numpy()
            for part in arrays.slices(table["_text"], SLICE_BYTES * 2):
                hashes = arrays.PrefixHash.of_bytes(part.data)
                starts, strings, files, loops = _cut(part.data, hashes, part.offsets, length)
                if not len(starts):
                    continue
                rows = np.searchsorted(part.offsets, starts, "right") - 1
                ids, places = keys[part.first + rows], starts - part.offsets[rows]
                sizes = strings + length - 1
                rank = np.empty(len(starts), np.int64)
                rank[np.lexsort((places, ids))] = np.arange(len(starts))
                first = _first_copies(part.data, hashes, starts, sizes, rank)
                known = first != np.arange(len(starts))
                bucket = files % buckets
                order = np.lexsort((known, bucket))  # a bucket's pieces with text come first
                full = order[~known[order]]
                text, ends = part.data[_ranges(starts[full], sizes[full])], np.concatenate([[0], np.cumsum(sizes[full])])
                signed = np.where(known, -strings, strings)
                present, each = np.unique(bucket, return_counts=True)
                cuts = np.concatenate([[0], np.cumsum(each)])
                full_cuts = np.concatenate([[0], np.cumsum(np.bincount(np.searchsorted(present, bucket[full]), minlength=len(present)))])
                packed = []
                for a, b, c, d in zip(cuts, cuts[1:], full_cuts, full_cuts[1:]):
                    own, with_text = order[a:b], full[c:d]
                    columns = (ids[own], places[own].astype(np.int32), signed[own].astype(np.int32), files[with_text], loops[with_text], text[ends[c]:ends[d]])
                    packed.append(b"".join(x.tobytes() for x in columns))
                yield pa.RecordBatch.from_arrays([
                    *[pa.array(x, pa.int32()) for x in (present, each, np.diff(full_cuts), list(map(len, packed)))],
                    pa.array([codec.compress(x, asbytes=True) for x in packed], pa.binary())], ["bucket", "pieces", "texts", "bytes", "packed"])
    return sent


def _unpacked(group: pa.Table) -> list[np.ndarray]:
    """Keys, starts and signed numbers of strings of all pieces; files, loops and text of those sent with text."""
    codec, found = pa.Codec("zstd"), []
    for row in group.select(["pieces", "texts", "bytes", "packed"]).to_pylist():
        data, at, columns = codec.decompress(row["packed"], row["bytes"]), 0, []
        for kind, count in ((np.int64, row["pieces"]), (np.int32, row["pieces"]), (np.int32, row["pieces"]), (np.uint32, row["texts"]), (np.bool_, row["texts"]), (np.uint8, None)):
            columns.append(np.frombuffer(data, kind, -1 if count is None else count, at) if at < row["bytes"] else np.zeros(0, kind))
            at += columns[-1].nbytes
        found.append(columns)
    return [np.concatenate(c) for c in zip(*found)]


def _repeats(length: int):
    def found(group: pa.Table) -> pa.Table:
        ids, places, strings, files, loops, data = _unpacked(group)
        places, strings = places.astype(np.int64), strings.astype(np.int64)
        known = strings < 0
        out = [(ids[known], places[known], places[known] - strings[known] + length - 1)]  # copies within a task
        ids, places, strings = ids[~known], places[~known], strings[~known]
        sizes = strings + length - 1
        starts = np.cumsum(sizes) - sizes
        # A string can only repeat where its file's hash occurs twice.
        _, which, times = np.unique(files, return_inverse=True, return_counts=True)
        some = np.flatnonzero((times[which] > 1) | loops)
        data = data[_ranges(starts[some], sizes[some])]
        ids, places, strings, files, sizes, loops = (x[some] for x in (ids, places, strings, files, sizes, loops))
        starts = np.cumsum(sizes) - sizes
        if len(some):
            hashes = arrays.PrefixHash.of_bytes(data)
            rank = np.empty(len(ids), np.int64)
            rank[np.lexsort((places, ids))] = np.arange(len(ids))
            copy = _first_copies(data, hashes, starts, sizes, rank) != np.arange(len(ids))
            out.append((ids[copy], places[copy], places[copy] + sizes[copy]))
            _, which, times = np.unique(files[~copy], return_inverse=True, return_counts=True)
            rest = np.flatnonzero(~copy)[(times[which] > 1) | loops[~copy]]
            piece = np.repeat(rest, strings[rest])
            at = _ranges(starts[rest], strings[rest]).astype(np.int64)
            _, number = arrays.numbered(hashes.of(at, at + length))
            twice = np.bincount(number)[number] > 1  # a string with a hash of its own isn't repeated
            piece, at = piece[twice], at[twice]
            order, new = sort_suffixes(data, hashes, at, files[piece], length) if len(at) else (at, at == 0)
            # Of equal strings the one that starts first stays. Pieces of one document may overlap, so places decide within it.
            _, document = np.unique(ids, return_inverse=True)
            time = document[piece] << 32 | (places[piece] + at - starts[piece])
            begins = np.flatnonzero(new)
            earliest = np.minimum.reduceat(time[order], begins) if len(begins) else time
            again = np.zeros(len(at), bool)
            again[order] = time[order] > np.repeat(earliest, np.diff(np.append(begins, len(order))))
            _verify(data, at, order, begins, time, again, length)
            joined = again[1:] & again[:-1] & (np.diff(at) == 1) & (np.diff(piece) == 0)
            edges = np.flatnonzero(again & ~np.append(False, joined)[:len(at)])
            stops = np.flatnonzero(again & ~np.append(joined, False)[:len(at)])
            place = (places[piece] + at - starts[piece])
            out.append((ids[piece[edges]], place[edges], place[stops] + length))
        columns = [np.concatenate(c) for c in zip(*out)]
        return pa.table({"id": columns[0], "start": columns[1].astype(np.int32), "end": columns[2].astype(np.int32)})
    return found


def _verify(data: np.ndarray, at: np.ndarray, order: np.ndarray, begins: np.ndarray, time: np.ndarray, again: np.ndarray, length: int) -> None:
    """Take back repeats whose bytes differ from the string that they were matched with.

    Where the string before was matched with the one before, only the last byte is new.
    """
    sizes = np.diff(np.append(begins, len(order)))
    by_time = np.lexsort((time[order], np.repeat(np.arange(len(begins)), sizes)))
    partner = np.empty(len(at), np.int64)
    partner[order] = at[np.repeat(order[by_time[begins]], sizes)]
    checked = np.flatnonzero(again)
    a, b = at[checked], partner[checked]
    follows = np.zeros(len(checked), bool)
    follows[1:] = (np.diff(a) == 1) & (np.diff(b) == 1)
    good = data[a + length - 1] == data[b + length - 1]
    for part in np.array_split(np.flatnonzero(~follows), max(1, len(a) // 20_000)):
        places = np.arange(length)
        good[part] = (data[a[part][:, None] + places] == data[b[part][:, None] + places]).all(axis=1)
    again[checked[~good]] = False


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's spans and cut them out."""
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, starts, ends in zip(batch.column("_text"), batch.column("_starts"), batch.column("_ends")):
            data = text.as_buffer()
            if starts.values is None or not len(starts.values):
                kept.append(data.to_pybytes())
                removed.append(0)
                spans.append(0)
                continue
            a, b = starts.values.to_numpy(), ends.values.to_numpy()
            order = np.argsort(a)
            a, b = a[order], np.maximum.accumulate(b[order])
            new = np.append(True, a[1:] > b[:-1])
            a, b = a[new], b[np.append(new[1:], True)]
            kept.append(b"".join(data[x:y].to_pybytes() for x, y in zip([0, *b.tolist()], [*a.tolist(), data.size])))
            removed.append(int((b - a).sum()))
            spans.append(len(a))
        yield pa.RecordBatch.from_arrays([*batch.columns[:-3], pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                                         [*batch.schema.names[:-3], "kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = 100) -> DataFrame:
    """Cut every byte that lies in an earlier-seen string of ``length`` bytes out of the texts.

    Added columns: ``n_bytes``, ``kept`` (the remaining bytes; a cut may split a
    character), ``n_removed`` and ``n_spans`` (stretches cut out). Strings are judged on
    the input, not on what is left. NULL is empty. Rows that repeat a key, or lack one,
    follow each other in the order of their texts, those without a key first.
    """
    added = ["n_bytes", "kept", "n_removed", "n_spans"]
    rows = with_unique_key(docs, key, text)
    kept = kept_columns(docs, added)
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    pieces = rows.select("_id", text_of(text).alias("_text")).mapInArrow(_send(length, size // BUCKET_BYTES + 1), PIECES)
    spans = (pieces.groupBy("bucket").applyInArrow(_repeats(length), "id long, start int, end int")
             .groupBy(F.col("id").alias("_span_of")).agg(F.collect_list("start").alias("_starts"), F.collect_list("end").alias("_ends")))
    joined = rows.join(spans, F.col("_id") == F.col("_span_of"), "left").select(
        *kept, F.octet_length(text_of(text)).cast("long").alias("n_bytes"), text_of(text).cast("binary").alias("_text"),
        *[F.coalesce(c, F.array().cast("array<int>")).alias(c) for c in ("_starts", "_ends")])
    schema = T.StructType([*joined.schema.fields[:-3], T.StructField("kept", T.BinaryType()), T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType())])
    return map_in_arrow(joined, _without, schema)
