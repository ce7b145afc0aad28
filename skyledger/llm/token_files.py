"""Write documents as token ids into Parquet files that can be read in part.

Each file holds a range of documents in ascending key order. The token list is a
list column with dictionary encoding, which packs an id into as many bits as the
file's distinct ids need; keys, counts and starts are delta-encoded. Small pages
with page indexes let a reader fetch single documents, and the counts and starts can
be read without the tokens.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from skyledger.llm import text_arrays as arrays
from skyledger.llm.columns import kept_columns, map_in_arrow, text_of


#: Text encoded at a time.
SLICE_BYTES = 4 << 20

#: Memory for remembered pieces, after which a worker starts afresh, and what a piece takes beside its text and ids.
KNOWN_BYTES, PIECE_BYTES = 56 << 20, 200

MARKS = ".,;:!?"


def _listed(column: pa.Array) -> list:
    """The values as a list. By way of numpy this takes a fraction of ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


class Encoder:
    """Encodes pieces of text that hold no white space, and remembers them as packed 32-bit ids.

    Many tokenizers lower-case a word and encode it and the marks behind it each by
    itself. For those, a word of plain letters goes straight to the tokenizer's model,
    and is remembered once for all its capitals and marks.
    """

    def __init__(self, rules: str):
        self.tokenizer = Tokenizer.from_str(rules)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0
        self.words_apart = all(self._whole([word + marks]) == [self._plain(word.lower()) + self._plain(marks)]
                               for word, marks in [("Word", ","), ("ENTIRELY", "?!"), ("s", "..."), ("Xqzvk", ":")])

    def _whole(self, pieces: list[str]) -> list[bytes]:
        return [array("i", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _plain(self, word: str) -> bytes:
        return array("i", [token.id for token in self.model.tokenize(word)]).tobytes()

    def _parted(self, pieces: pa.Array) -> pa.Array:
        """Each piece without the marks behind it, and without capitals if it is a plain word then."""
        if not self.words_apart:
            return pieces
        bare = pc.ascii_rtrim(pieces, MARKS)
        # Behind other characters than these, a mark may belong to a longer run.
        apart = pc.if_else(pc.match_substring_regex(bare, "[0-9A-Za-z]$"), bare, pieces)
        return pc.if_else(pc.ascii_is_alpha(bare), pc.ascii_lower(bare), apart)

    def encode(self, pieces: pa.Array) -> list[bytes]:
        if self.known_bytes > KNOWN_BYTES:
            self.known.clear()
            self.known_bytes = 0
        known, before = self.known, len(self.known)
        parted = self._parted(pieces)
        coded = parted.dictionary_encode()
        words, new = _listed(coded.dictionary), []
        for word in words:
            if word not in known:
                if self.words_apart and word.isascii() and word.isalpha():
                    known[word] = self._plain(word)
                else:
                    new.append(word)
        known.update(zip(new, self._whole(new)))
        found = [known[word] for word in words]
        packed = [found[code] for code in _listed(coded.indices)]
        marked = np.flatnonzero(pc.binary_length(pieces).to_numpy() - pc.binary_length(parted).to_numpy())
        for place, piece, word in zip(marked.tolist(), _listed(pieces.take(marked)), _listed(parted.take(marked))):
            marks = piece[len(word):]
            if marks not in known:
                known[marks] = self._plain(marks)
            packed[place] += known[marks]
        # A plain word seldom takes more than its PIECE_BYTES; other pieces can be of any length.
        self.known_bytes += PIECE_BYTES * (len(known) - before) + sum(len(w) + len(known[w]) for w in new)
        return packed


#: Encoders by their tokenizer's rules, kept from task to task of one worker.
_encoders: dict[str, Encoder] = {}


def file_options(row_group_bytes: int = 64 << 20, page_rows: int = 2000) -> dict[str, str]:
    """How the Parquet writer lays out token files."""
    options = {
        "compression": "zstd", "parquet.writer.version": "PARQUET_2_0", "parquet.block.size": str(row_group_bytes),
        "parquet.page.row.count.limit": str(page_rows), "parquet.page.size": str(1 << 20), "parquet.enable.dictionary": "true"}
    return options | {f"parquet.enable.dictionary#{c}": "false" for c in ("doc_id", "start_in_part", "n_tokens")}


def encode(encoder: Encoder, column: pa.Array, end: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Token counts and ids of texts, ``end`` after each, some MB of text at a time.

    For tokenizers that never join across white space, as those that drop it: each
    distinct piece between blanks is encoded once.
    """
    column = column.cast(pa.large_string()).fill_null("")
    for part in arrays.slices(column, SLICE_BYTES):
        pieces = pc.ascii_split_whitespace(column.slice(part.first, part.last - part.first))
        codes = pieces.flatten().dictionary_encode()
        packed = [*encoder.encode(codes.dictionary), array("i", [end]).tobytes()]
        lengths = np.fromiter(map(len, packed), np.int32, len(packed)) // 4
        ids = np.frombuffer(b"".join(packed), np.int32)
        offsets = pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
        which = np.insert(codes.indices.to_numpy(), offsets[1:], len(packed) - 1)
        each = lengths[which]
        ends = np.cumsum(each, dtype=np.int32)
        places = np.repeat(np.cumsum(lengths, dtype=np.int32)[which] - ends, each)
        places += np.arange(len(places), dtype=np.int32)
        tokens = ids[places]
        yield np.diff(ends[offsets[1:] + np.arange(len(offsets) - 1)], prepend=0).astype(np.int64), tokens


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int, text: str = "text", key: str = "doc_id") -> None:
    """Encode whole texts with the tokenizer in the JSON file ``tokenizer`` and write them to ``path``.

    Columns of the files: ``part`` and ``start_in_part`` (where a document's ids begin
    among those of its part), ``n_tokens`` (with the end id), ``tokens``, and the other
    columns of ``docs``. Parts follow each other in ascending ``key`` order, NULL first;
    rows with one key follow their texts' order. A NULL or empty text is the end id alone.
    """
    added = ["part", "start_in_part", "n_tokens", "tokens"]
    with open(tokenizer, encoding="utf-8") as file:
        rules = file.read()  # sent along, as executors may lack the file
    kept = kept_columns(docs, [*added, text])
    rows = docs.select(*kept, text_of(text).alias("_text")).repartitionByRange(key).sortWithinPartitions(key, "_text")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each core has a task already
        if rules not in _encoders:
            _encoders[rules] = Encoder(rules)
        start = 0
        for batch in batches:
            first = 0
            for counts, tokens in encode(_encoders[rules], batch.column("_text"), end):
                ends = np.cumsum(counts)
                some = batch.slice(first, len(counts))
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(tokens))
                yield pa.RecordBatch.from_arrays([*some.columns[:-1], pa.array(start + ends - counts), pa.array(counts), lists],
                                                 [*batch.schema.names[:-1], *added[1:]])
                first, start = first + len(counts), start + int(ends[-1])

    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("start_in_part", T.LongType()), T.StructField("n_tokens", T.LongType()),
                           T.StructField("tokens", T.ArrayType(T.IntegerType()))])
    (map_in_arrow(rows, arrays.tidy(encoded), schema).withColumn("part", F.spark_partition_id())
     .write.options(**file_options()).parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Token files with ``start``, the ids of all documents before each, instead of the part's own count."""
    files = spark.read.parquet(path)
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("_size")).orderBy("part").collect()  # one row for each file
    before = np.cumsum([0, *[r["_size"] for r in sizes]]).tolist()
    starts = spark.createDataFrame([(r["part"], b) for r, b in zip(sizes, before)], "_part int, _before long")
    return (files.join(F.broadcast(starts), F.col("part") == F.col("_part"))
            .withColumn("start", F.col("_before") + F.col("start_in_part")).drop("_part", "_before", "part", "start_in_part"))


def checksums(tokens: DataFrame, column: str = "tokens") -> DataFrame:
    """Replace the token list by ``ids_crc32``, the CRC-32 of its ids as little-endian 32-bit numbers."""
    rows = tokens.select(*kept_columns(tokens, [column]), column)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(column)
            ids, offsets = lists.values.to_numpy(zero_copy_only=False).astype("<u4"), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.int64())], [*batch.schema.names[:-1], "ids_crc32"])

    return map_in_arrow(rows, summed, T.StructType([*rows.schema.fields[:-1], T.StructField("ids_crc32", T.LongType())]))
