"""Passages that stand more than once, against a brute-force version over small tables."""

import collections
import random
import re

import pytest
from pyspark.sql import functions as F

from skyledger.llm.repeated_passages import COVERS, period_for, remove_repeated_passages


def brute(texts, length):
    """Words, removed words and remaining text of every text."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = collections.Counter(tuple(w[i:i + length]) for w in words for i in range(len(w) - length + 1))
    found = []
    for w in words:
        gone = {i + k for i in range(len(w) - length + 1) if seen[tuple(w[i:i + length])] > 1 for k in range(length)}
        found.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return found


def made_up_texts(seed):
    """Random texts that share passages of 5 to 60 words at random places, with odd white space and letters."""
    draw = random.Random(seed)
    word = lambda: draw.choice(["a", "bb", "É", "日本", "x y", "c,", "D"]) + str(draw.randrange(30))
    shared = [[word() for _ in range(size)] for size in (5, 20, 34, 35, 36, 40, 60)]
    texts = []
    for _ in range(120):
        parts = []
        for _ in range(draw.randrange(5)):
            parts += [word() for _ in range(draw.randrange(25))] + (draw.choice(shared) if draw.random() < 0.6 else [])
        texts.append("".join(w + draw.choice([" ", "\n", "\t ", "  "]) for w in parts))
    return texts + [None, "", " \n", "one", "same words here " * 40, texts[0], texts[0]]


@pytest.mark.parametrize("period", COVERS)
def test_covers_hold_an_offset_for_every_distance(period):
    cover = set(COVERS[period])
    assert all(any((i + k) % period in cover and (j + k) % period in cover for k in range(period)) for i in range(period) for j in range(period))


@pytest.mark.parametrize("length", [1, 2, 9, 35])
def test_equals_brute_force(spark, length):
    texts = made_up_texts(length)
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(5)
    got = sorted(tuple(r) for r in remove_repeated_passages(docs, length=length, slice_bytes=2000).select("id", "n_words", "n_removed", "kept").collect())
    assert got == [(i, *row) for i, row in enumerate(brute(texts, length))]
    assert length - period_for(length) + 1 >= 1


def test_other_columns_pass_and_clashing_ones_are_replaced(spark):
    passage = " ".join(f"w{i}" for i in range(35))
    rows = spark.createDataFrame([(None, passage + " end"), (None, "start " + passage), (3, None)], "doc_id long, Text string")
    rows = rows.withColumn("a.b", F.array(F.lit(1))).withColumn("KEPT", F.lit("old")).withColumn("slice", F.lit(7)).withColumn("c0", F.lit("x"))
    found = remove_repeated_passages(rows)
    assert found.columns == ["doc_id", "Text", "a.b", "slice", "c0", "n_words", "n_removed", "kept"]
    assert sorted((r.kept, r.n_removed, r["a.b"], r.slice, r.c0) for r in found.collect()) == [("", 0, [1], 7, "x"), ("end", 35, [1], 7, "x"), ("start", 35, [1], 7, "x")]


def test_empty_table_and_very_long_text(spark):
    docs = spark.createDataFrame([(1, " ".join(map(str, range(400_000)))), (2, "x" * 3_000_000), (3, " ".join(map(str, range(100, 150))))], "doc_id int, text string")
    assert remove_repeated_passages(docs.where("false")).count() == 0
    got = {r.doc_id: (r.n_words, r.n_removed) for r in remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed").collect()}
    assert got == {1: (400_000, 50), 2: (1, 0), 3: (50, 50)}
