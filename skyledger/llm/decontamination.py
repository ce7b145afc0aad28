"""Find passages of test sets in training documents.

The documents are cut into shards of a few MB inside each task. Every shard gets an
FM-index over its words, which is searched for all windows of the test items.
Documents are never shuffled. The items are a query set: they go to the tasks in
blocks of bounded size, and each further block is another pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.llm import text_arrays as arrays
from skyledger.llm.columns import kept_columns, map_in_arrow, text_of
from skyledger.llm.word_index import WordIndex

SHARD_BYTES = 3 << 20
BLOCK_BYTES = 16 << 20
SEPARATOR = np.uint64(0)


def word_hashes(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of lower-cased texts (digits, a-z and all beyond ASCII) in slices: their row in the column, their hash."""
    for piece in arrays.slices(column):
        data = arrays.LOWER[piece.data]
        rows, starts, ends = arrays.words(data, piece.offsets, arrays.ALNUM)
        yield rows + piece.first, arrays.mixed(arrays.PrefixHash.of_bytes(data).of(starts, ends)) | np.uint64(1)


def gathered(batches: Iterator[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.Table]:
    """Batches put together or cut until each has about ``limit`` bytes of text, a longer text alone."""
    waiting, held = [], 0
    for batch in batches:
        for piece in arrays.slices(batch.column(column), limit):
            waiting.append(batch.slice(piece.first, piece.last - piece.first))
            held += len(piece.data)
            if held >= limit:
                yield pa.Table.from_batches(waiting).combine_chunks()
                waiting, held = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()


def _windows(texts: list[str], length: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By window length: the windows' word hashes, a row each, and the item of each. An item shorter than ``length`` is one window."""
    found: dict[int, tuple[list, list]] = {}
    rows, hashes = (np.concatenate(x) for x in zip(*word_hashes(pa.array(texts, pa.large_string()))))
    for item, words in enumerate(np.split(hashes, np.searchsorted(rows, np.arange(1, len(texts))))):
        if size := min(length, len(words)):
            windows, items = found.setdefault(size, ([], []))
            windows.append(np.lib.stride_tricks.sliding_window_view(words, size))
            items.append(np.full(len(words) - size + 1, item))
    return {size: (np.concatenate(w), np.concatenate(i)) for size, (w, i) in found.items()}


def _search(shard: pa.Table, windows: dict[int, tuple[np.ndarray, np.ndarray]], ids: list[str | None]) -> pa.Table:
    parts = list(word_hashes(shard["_text"]))
    rows, hashes = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
    counts = np.bincount(rows, minlength=shard.num_rows)
    begins = np.cumsum(counts + 1) - counts - 1  # with a separator after each text
    text = np.full(len(hashes) + shard.num_rows, SEPARATOR)
    text[np.arange(len(hashes)) + rows] = hashes
    hit = np.zeros(len(text) + 1, np.int64)
    pairs = []
    if len(hashes):
        index = WordIndex(text)
        for size, (phrases, items) in windows.items():
            which, starts = index.search(phrases)
            np.add.at(hit, starts, 1)
            np.add.at(hit, starts + size, -1)
            found = np.searchsorted(begins, starts, "right") - 1
            pairs.append(np.unique(found * len(ids) + items[which]))
    for row, spans in enumerate(shard["_spans"].to_pylist()):  # found for earlier blocks of items
        for start, end in zip(spans[::2], spans[1::2]):
            hit[begins[row] + start] += 1
            hit[begins[row] + end] -= 1
    edges = np.diff(np.concatenate([[False], np.cumsum(hit)[:-1] > 0, [False]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    of = np.searchsorted(begins, starts, "right") - 1
    spans = np.stack([starts - begins[of], ends - begins[of]], 1).ravel().astype(np.int32)
    pairs = np.unique(np.concatenate([*pairs, np.zeros(0, np.int64)]).astype(np.int64))
    named = pa.array([ids[p % len(ids)] for p in pairs], pa.string())
    bounds = lambda of_row: pa.array(np.searchsorted(of_row, np.arange(shard.num_rows + 1)), pa.int32())
    return (shard.set_column(shard.column_names.index("_n_words"), "_n_words", pa.array(counts, pa.int64()))
            .set_column(shard.column_names.index("_spans"), "_spans", pa.ListArray.from_arrays(bounds(np.repeat(of, 2)), pa.array(spans)))
            .append_column("_found", pa.ListArray.from_arrays(bounds(pairs // len(ids)), named)))


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_text: str = "text", item_id: str = "item_id",
                  length: int = 10) -> DataFrame:
    """Add what of each document also stands in a test item.

    A passage is ``length`` consecutive words of an item, or a shorter item whole.
    Added columns: ``n_words``, ``n_hit`` (words inside any such passage), ``spans``
    (flat array of start and end in words, merged and ascending) and ``items`` (sorted
    distinct ids of the items found, as strings). NULL and empty texts have no words;
    an item without words is never found, and one without an id adds hits but no name.
    """
    kept = kept_columns(docs, ["n_words", "n_hit", "spans", "items"])
    total = items.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    rows = docs.select(*kept, text_of(text).alias("_text"), F.lit(0).cast("long").alias("_n_words"),
                       F.array().cast("array<int>").alias("_spans"), F.array().cast("array<string>").alias("_items"))
    searched = False
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64(item_text), F.lit(blocks)) == block).where(F.length(item_text) > 0)
        asked = part.select(F.col(item_id).cast("string"), F.col(item_text)).collect()  # about BLOCK_BYTES
        if not asked:
            continue
        sent = docs.sparkSession.sparkContext.broadcast(([r[0] for r in asked], _windows([r[1] for r in asked], length)))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            ids, windows = sent.value
            for shard in gathered(batches, "_text", SHARD_BYTES):
                yield from _search(shard, windows, ids).to_batches()

        schema = T.StructType([*rows.schema.fields, T.StructField("_found", T.ArrayType(T.StringType()))])
        rows = map_in_arrow(rows, arrays.tidy(search), schema).withColumn("_items", F.concat("_items", "_found")).drop("_found")
        searched = True
    if not searched:
        rows = rows.withColumn("_n_words", F.size(F.array_remove(F.split(F.lower("_text"), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")).cast("long"))
    n_hit = F.aggregate(F.transform("_spans", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x).cast("long")), F.lit(0).cast("long"), lambda a, x: a + x)
    return rows.select(*kept, F.col("_n_words").alias("n_words"), n_hit.alias("n_hit"), F.col("_spans").alias("spans"),
                       F.array_sort(F.array_distinct(F.array_compact("_items"))).alias("items"))
