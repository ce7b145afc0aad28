"""Score texts with a byte model by partial matching, and with word frequencies.

The byte model is a trie of contexts of up to five bytes, about a word, kept as a table
with one row for each six-byte string of the corpus. A symbol that hasn't followed the longest
context escapes to the next shorter one, where symbols that did follow the longer one
are excluded. The trie and the word counts grow with the corpus and are never held by
one task: documents are dealt into slices, each slice lists the strings and words that
it holds, and gets back the values of just these.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.llm import text_arrays as arrays
from skyledger.llm.columns import kept_columns, text_of
from skyledger.sources.tables import materialize, materialized_for_now

SLICE_BYTES = 16 << 20
#: Text of a slice worked on at a time. Each byte takes dozens of bytes of memory then.
PIECE_BYTES = 2 << 20
#: Each slice lists its keys in ascending order, so their differences take less room than a dictionary.
SORTED_KEYS = {"parquet.writer.version": "PARQUET_2_0", "parquet.enable.dictionary#key": "false", "compression": "zstd"}
#: Log probabilities of single bytes are rounded to this part of one; a score of thousands of bytes stays right to a millionth.
VALUE_STEPS = float(1 << 28)
#: Longest context in bytes. A string of one byte more must fit the 63 bits below ``END_WORD``.
ORDER = 5

#: Bytes that UTF-8 never uses stand for what comes before a text and for its end.
BEFORE, END = 0xFE, 0xFF
SYMBOLS = 257  # all bytes and the end

#: The end of a text counts as a word of its own.
END_WORD = np.uint64(1) << np.uint64(63)


def _strings(piece: arrays.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Row and string of ``ORDER`` + 1 bytes of every byte and of every text's end."""
    count = piece.last - piece.first
    lengths = np.diff(piece.offsets)
    rows = np.repeat(np.arange(count), lengths + ORDER + 1)
    data = np.full(len(piece.data) + count * (ORDER + 1), BEFORE, np.uint64)
    data[np.arange(len(piece.data)) + np.repeat(np.arange(count), lengths) * (ORDER + 1) + ORDER] = piece.data
    data[np.cumsum(lengths + ORDER + 1) - 1] = END
    found = data[ORDER:].copy()
    for i in range(1, ORDER + 1):
        found |= data[ORDER - i:-i] << np.uint64(8 * i)
    own = rows[ORDER:] == rows[:-ORDER]
    return rows[ORDER:][own], found[own]


def _words(piece: arrays.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash, at least ``END_WORD``, of every word and of every text's end."""
    data = arrays.LOWER[piece.data]
    rows, starts, ends = arrays.words(data, piece.offsets, arrays.PRINTED)
    hashes = arrays.mixed(arrays.PrefixHash.of_bytes(data).of(starts, ends)) >> np.uint64(1) | END_WORD
    count = piece.last - piece.first
    return np.concatenate([rows, np.arange(count)]), np.concatenate([hashes, np.full(count, END_WORD)])


def _tally(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, new = keys[order], np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    return keys[new], np.add.reduceat(counts[order], new) if len(new) else counts


def _listed(table: pa.Table) -> pa.Table:
    """What a slice's texts hold, with its count in the texts to learn from."""
    slice_ = table["_slice"][0].as_py()
    taught, found = table["_taught"].to_numpy(), []
    for piece in arrays.slices(table["_text"], PIECE_BYTES):
        for rows, keys in (_strings(piece), _words(piece)):
            for learn in (True, False):
                own = np.sort(keys[taught[piece.first:piece.last][rows] == learn])
                new = np.flatnonzero(np.diff(own, prepend=~own[:1]))
                found.append((own[new].astype(np.uint64), np.diff(np.append(new, len(own))) * learn))
    keys, counts = _tally(*(np.concatenate(x) for x in zip(*found)))
    return pa.table({"slice": np.full(len(keys), slice_, np.int32), "key": keys.view(np.int64), "n": counts.astype(np.int64)})


def _scored(names: list[str], docs: pa.Table, values: pa.Table) -> pa.Table:
    keys = values["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys, known = keys[order], values["value"].to_numpy()[order]
    words_from = np.searchsorted(keys, END_WORD)
    strings = keys[:words_from]
    found = []
    for piece in arrays.slices(docs["_text"], PIECE_BYTES) if docs.num_rows else ():
        count = piece.last - piece.first
        rows, at = _strings(piece)
        score = np.bincount(rows, known[np.searchsorted(strings, at)], count)
        rows, at = _words(piece)
        times = known[words_from + np.searchsorted(keys[words_from:], at)]
        # The end of each text is a word, so no text is without one.
        found.append((np.bincount(rows, minlength=count), np.bincount(rows, times > 0, count).astype(np.int64), np.bincount(rows, np.log10(times + 1), count), score))
    out = docs.select(names)
    for name, column in zip(("n_tokens", "n_known", "_logs", "score"), zip(*found)):
        out = out.append_column(name, pa.array(np.concatenate(column)))
    return out


def _value(n: Column, total: Column, kinds: Column, shorter: Column) -> Column:
    """log10 of a symbol's probability in a context that has seen it ``n`` times, or by the ``shorter`` context."""
    part = lambda what: F.log10(what / (total + kinds))
    return F.when(n > 0, part(n)).otherwise(F.when(kinds > 0, part(kinds)).otherwise(0.0) + shorter)


def trie_scores(strings: DataFrame, stored: Callable[[DataFrame, str], DataFrame] = materialize) -> DataFrame:
    """``key`` and ``value``: log10 of the probability of a string's last byte after those before it.

    ``strings`` has each string of ``ORDER`` + 1 bytes (``key``) with its count in the texts to learn
    from (``n``), which may be 0. Probabilities are worked out from the shortest strings to the longest:
    each takes over what the string without its first byte has found, so that short strings, which
    are few, are looked up once and not for every long one. ``stored`` keeps the counts of the shorter
    strings until the result has been read.
    """
    levels = [strings]  # counts of strings of ORDER + 1 bytes down to 1
    for order in range(ORDER - 1, -1, -1):
        levels.append(stored(levels[-1].groupBy(F.col("key").bitwiseAND((1 << 8 * (order + 1)) - 1).alias("key")).agg(F.sum("n").alias("n")), "strings"))
    context = Window.partitionBy(F.shiftright("key", 8))  # at most SYMBOLS rows
    found = None
    for order, level in enumerate(reversed(levels)):
        rows = level.select("key", "n")
        if order:
            lower = found.select(*[F.col(c).alias(f"_{c}") for c in ("key", "n", "all", "kinds", "shorter")])
            rows = rows.join(lower, F.col("key").bitwiseAND((1 << 8 * order) - 1) == F.col("_key")).drop("_key")
            # How often the context's followers follow the next shorter context, where they are excluded.
            rows = rows.withColumn("_below", F.sum(F.when(F.col("n") > 0, F.col("_n")).otherwise(0)).over(context))
        rows = rows.withColumns({"all": F.sum("n").over(context), "kinds": F.count_if(F.col("n") > 0).over(context)})
        shorter = (_value(F.col("_n"), F.col("_all") - F.col("_below"), F.col("_kinds") - F.col("kinds"), F.col("_shorter")) if order
                   else -F.log10(F.greatest(F.lit(1), SYMBOLS - F.col("kinds"))))
        found = rows.select("key", "n", "all", "kinds", F.when(F.col("n") == 0, shorter).alias("shorter"))
    return found.select("key", _value(F.col("n"), F.col("all"), F.col("kinds"), F.col("shorter")).alias("value"))


def score_texts(docs: DataFrame, learn: Column, text: str = "text") -> DataFrame:
    """Add the scores of every text; ``learn`` says which texts to learn from.

    Added columns: ``n_tokens`` (lower-cased words between white space, and one for the
    end), ``n_known`` (those that occur in the texts learnt from), ``train_tokens`` (all
    tokens learnt from), ``base_score`` (log10 probability by word frequency, each count
    raised by one) and ``score`` (log10 probability of the text's bytes and its end by
    partial matching). A NULL text is empty; its end is still scored.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = kept_columns(docs, [*added, text])
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    dealt = F.pmod(F.xxhash64(F.col(text), *[F.col(c) for c in kept]), F.lit(size // SLICE_BYTES + 1)).cast("int")
    rows = docs.select(*kept, F.coalesce(learn, F.lit(False)).alias("_taught"), text_of(text).alias("_text"), dealt.alias("_slice"))
    listed = materialize(rows.select("_taught", "_text", "_slice").groupBy("_slice").applyInArrow(lambda table: arrays.tidy_group(_listed, table), "slice int, key long, n long"), "listed-strings", SORTED_KEYS)
    with materialized_for_now(docs.sparkSession, "corpus-counts") as stored:
        totals = stored(listed.groupBy("key").agg(F.sum("n").alias("n")), "all")
        words = totals.where("key < 0")
        all_tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
        strings = trie_scores(totals.where("key >= 0"), stored)
        # There is a value for nearly every byte of text. Without their last bits they compress better.
        rounded = F.rint(F.col("value") * VALUE_STEPS) / VALUE_STEPS
        values = materialize(words.select("key", F.col("n").cast("double").alias("value")).unionAll(strings.select("key", rounded)), "corpus-values")
    asked = listed.select("slice", "key").join(values, "key").select("slice", "key", "value")
    names = [f.name for f in rows.schema.fields[:-3]]
    schema = T.StructType([*rows.schema.fields[:-3], T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
                           T.StructField("_logs", T.DoubleType()), T.StructField("score", T.DoubleType())])
    scored = rows.groupBy("_slice").cogroup(asked.groupBy("slice")).applyInArrow(lambda a, b: arrays.tidy_group(partial(_scored, names), a, b), schema)
    return scored.select(*kept, "n_tokens", "n_known", F.lit(all_tokens).cast("long").alias("train_tokens"),
                         (F.col("_logs") - F.col("n_tokens") * F.log10(F.lit(float(all_tokens + kinds + 1)))).alias("base_score"), "score")
