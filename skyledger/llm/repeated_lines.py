"""Remove lines that repeat, or nearly repeat, a line elsewhere in the corpus.

Lines are normalised (lower case, digits as 0, other characters as blanks) and their words
dealt over blocks by their hashes, about three to a block. A line's fingerprint is the
SimHash of each block. A changed word touches only the blocks of the old and the new word,
so near copies still agree in other blocks: lines that agree in a pair of blocks are
candidates. Lines of a few words are candidates if they agree in all words but one.
Each group of candidates is compared with its centre first, and what that doesn't connect
with the whole group. Candidates are verified by edit similarity, and of each connected
group the first line stays.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import text_arrays as arrays
from skyledger.llm.columns import kept_columns, text_of, with_unique_key
from skyledger.llm.linking import connect, shared_buckets, still_apart
from skyledger.sources.tables import materialize

#: Blocks of a fingerprint. A line of many words has more; these are then a sample of its words.
BLOCKS = 8

#: The pairs of blocks in which lines meet, for lines of up to 15 words, which fill four blocks, and for longer ones.
_PAIRS = {4: [(0, 1), (1, 2), (2, 3), (3, 0), (0, 2), (1, 3)], BLOCKS: [(i, (i + 1) % BLOCKS) for i in range(BLOCKS)]}

#: Lines of up to so many words are too short for blocks.
SHORT = 8

#: Lines with a fifth of their words changed differ in about 13 of the 64 bits of a SimHash over all words, give
#: or take 3.2; unrelated lines in 32, give or take 4.
FAR_BITS = 22

_NORMAL = np.where(arrays.ALNUM, arrays.LOWER, 32).astype(np.uint8)[arrays.LOWER]
_NORMAL[48:58] = 48


def _simhash(words: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A 64-bit SimHash of each run of word hashes: the bits that most of its words have."""
    ones = np.add.reduceat(np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1), starts, axis=0, dtype=np.int32)
    return np.packbits(2 * ones > counts[:, None], axis=1).view(np.uint64).ravel()


def _block_keys(words: np.ndarray, line: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Line and key of every pair of blocks; a line of level n deals its words over 2**n blocks."""
    block = (words >> np.uint64(20) & ((np.uint64(1) << levels.astype(np.uint64)) - np.uint64(1))[line]).astype(np.int64)
    taken = block < BLOCKS
    place, words = (line * BLOCKS + block)[taken], words[taken]
    order = np.argsort(place, kind="stable")
    place, words = place[order], words[order]
    starts = np.flatnonzero(np.diff(place, prepend=-1))
    counts = np.diff(np.append(starts, len(place)))
    prints, filled = np.zeros(len(levels) * BLOCKS, np.uint64), np.zeros(len(levels) * BLOCKS, np.int64)
    if len(starts):
        prints[place[starts]], filled[place[starts]] = _simhash(words, starts, counts), counts
    prints, filled = prints.reshape(-1, BLOCKS), filled.reshape(-1, BLOCKS)
    lines, keys = [], []
    for blocks, pairs in _PAIRS.items():
        those = np.flatnonzero((levels == 2) == (blocks == 4))
        for number, (i, j) in enumerate(pairs):
            # One or two words are shared by too many lines to tell anything.
            full = those[filled[those, i] + filled[those, j] >= 3]
            salt = levels[full].astype(np.uint64) * np.uint64(64) + np.uint64(number)
            lines.append(full)
            keys.append(arrays.mixed(arrays.mixed(prints[full, i] + salt) + prints[full, j]))
    return np.concatenate(lines), np.concatenate(keys)


def _levels(count: np.ndarray) -> np.ndarray:
    return np.maximum(np.log2(np.maximum(count, 1)).astype(np.int64) - 1, 2)


def _keys(words: np.ndarray, line: np.ndarray, count: np.ndarray) -> pa.Array:
    """The keys by which each line is looked up.

    Lines whose number of words is close to a limit have those of both sides of it, so that
    an added or missing word doesn't part near copies.
    """
    margin = 1 + count // 32
    low, high = _levels(count - margin), _levels(count + margin)
    long = count >= SHORT
    found = [_block_keys(words[long[line]], (np.cumsum(long) - 1)[line[long[line]]], low[long])]
    found[0] = np.flatnonzero(long)[found[0][0]], found[0][1]
    both = low != high
    if both.any():
        number = np.cumsum(both) - 1
        some = both[line]
        lines, keys = _block_keys(words[some], number[line[some]], high[both])
        found.append((np.flatnonzero(both)[lines], keys))
    lines, keys = (np.concatenate(x) for x in zip(*found))
    # Short lines meet as a whole and without each of their words in turn.
    short = np.flatnonzero(count <= SHORT)
    if len(short):
        sums = np.add.reduceat(words, np.cumsum(count) - count)
        one = count[line] <= SHORT
        lines = np.concatenate([lines, short, line[one]])
        keys = np.concatenate([keys, arrays.mixed(sums[short]), arrays.mixed(sums[line[one]] - words[one])])
    order = np.argsort(lines, kind="stable")
    ends = np.searchsorted(lines[order], np.arange(len(count) + 1))
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(keys[order].view(np.int64)))


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place, hash, SimHash, length and keys of every normalised line with a word."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for piece in arrays.slices(batch.column(1), 1 << 20):
            breaks = np.flatnonzero(piece.data == 10)
            data = _NORMAL[piece.data]
            rows, starts, ends = arrays.words(data, piece.offsets, arrays.ALNUM)
            if not len(rows):
                continue
            hashes = arrays.mixed(arrays.PrefixHash.of_bytes(data).of(starts, ends))
            before = np.searchsorted(breaks, starts)
            new = np.flatnonzero((np.diff(before, prepend=-1) != 0) | (np.diff(rows, prepend=-1) != 0))
            count = np.diff(np.append(new, len(rows)))
            line = arrays.PrefixHash(hashes).of(new, new + count)
            prints = _simhash(hashes, new, count).view(np.int64)
            keys = _keys(hashes, np.repeat(np.arange(len(new)), count), count)
            length = np.add.reduceat(ends - starts, new) + count - 1
            number = before[new] - np.searchsorted(breaks, piece.offsets[rows[new]])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[piece.first + rows[new]], number.astype(np.int32), arrays.mixed(line).view(np.int64), prints, length.astype(np.int32), keys)],
                                             ["id", "at", "line", "print", "length", "keys"])


def _normal(line: Column) -> Column:
    """A line as it is compared: what ``_lines`` hashes, as text."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.translate(line, string.ascii_uppercase, string.ascii_lowercase), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "), "[0-9]", "0"))


def _near(one: Column, other: Column) -> Column:
    lengths = F.least(one["length"], other["length"]) >= 0.8 * F.greatest(one["length"], other["length"])
    return lengths & (F.bit_count(one["print"].bitwiseXOR(other["print"])) <= FAR_BITS)


def remove_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", least: float = 0.8, shortest: int = 20) -> DataFrame:
    """Take repeated lines out of the texts.

    Lines of at least ``shortest`` normalised characters count as one if they are equal
    after normalising or connected by edit similarities of at least ``least``. The first
    occurrence, by key and place, stays. Added columns: ``n_lines`` and ``n_removed``
    (lines, blank ones included). NULL texts stay NULL and have no lines; shorter lines
    are never removed. Rows that repeat or lack a key follow the order of their texts.
    """
    docs = with_unique_key(docs, key, text)
    every = materialize(docs.select("_id", text_of(text)).mapInArrow(_lines, "id long, at int, line long, print long, length int, keys array<long>")
                        .where(F.col("length") >= shortest), "lines")
    distinct = materialize(every.groupBy("line").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("n"), F.first("keys").alias("keys"),
                                                     F.first(F.struct("print", "length")).alias("sketch")), "distinct-lines")
    shared = shared_buckets(distinct.select(F.col("line").alias("id"), F.explode(F.array_distinct("keys")).alias("bucket")))
    asked = (distinct.join(shared.select(F.col("id").alias("_met")), F.col("line") == F.col("_met"), "left_semi")
             .groupBy(F.col("first.id").alias("of")).agg(F.collect_list(F.struct("line", "first.at", "sketch")).alias("asked")))
    texts = materialize(docs.select("_id", text).join(asked, F.col("_id") == F.col("of"))
                        .select(F.split(text, "\n").alias("_lines"), F.explode("asked").alias("x"))
                        .select("x.line", "x.sketch", _normal(F.get("_lines", F.col("x.at"))).alias("words")), "line-texts")
    side = lambda name: texts.select(F.col("line").alias(name), F.col("words").alias(f"words_{name}"), F.col("sketch").alias(f"sketch_{name}"))
    # With a limit the distance is only worked out near the diagonal, and is -1 beyond it.
    distance = F.expr(f"levenshtein(words_a, words_b, cast(greatest(length(words_a), length(words_b)) * {round(1 - least, 9)} as int))")
    verify = lambda pairs: pairs.join(side("a"), "a").join(side("b"), "b").where(_near(F.col("sketch_a"), F.col("sketch_b")) & (distance >= 0)).select("a", "b")
    sketches = distinct.select(F.col("line").alias("id"), "sketch")
    linked = connect(shared, lambda shared, linked: still_apart(shared, linked, sketches, _near), verify)
    groups = distinct.join(linked.withColumnRenamed("id", "_line"), F.col("line") == F.col("_line"), "left").select(
        "line", "first", "n", F.coalesce("component", "line").alias("group"))
    firsts = groups.groupBy("group").agg(F.min("first").alias("stays"), F.sum("n").alias("all")).where(F.col("all") > 1)
    repeated = materialize(groups.join(firsts, "group").select("line", "stays"), "repeated-lines")
    gone = (every.join(repeated, "line").where(F.struct("id", "at") != F.col("stays"))
            .groupBy(F.col("id").alias("_gone_of")).agg(F.sort_array(F.collect_list("at")).alias("_gone")))
    kept = kept_columns(docs.drop("_id"), ["n_lines", "n_removed", text])
    rows = docs.join(gone, F.col("_id") == F.col("_gone_of"), "left").select(*kept, F.col(text), F.split(text, "\n").alias("_lines"), "_gone")
    left = F.array_join(F.filter("_lines", lambda line, i: ~F.array_contains("_gone", i)), "\n")
    return rows.select(*kept, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(left).alias(text),
                       F.when(F.col("_lines").isNull(), 0).otherwise(F.size("_lines")).cast("long").alias("n_lines"),
                       F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")).cast("long").alias("n_removed"))
