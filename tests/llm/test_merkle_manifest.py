"""Merkle trees and proofs against a plain recursive version."""

import hashlib

import pytest
from pyspark.sql import functions as F

from skyledger.llm.merkle_manifest import add_proofs, fold, proof_digests, row_digest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and for every leaf its siblings level by level."""
    level, places, siblings = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        runs = [level[i:i + 8] for i in range(0, len(level), 8)]
        for leaf, place in enumerate(places):
            siblings[leaf] += [d for k, d in enumerate(runs[place // 8]) if k != place % 8]
        level, places = [digest(*run) for run in runs], [p // 8 for p in places]
    return level[0], siblings


@pytest.mark.parametrize("sizes, block_levels", [({"en": 1}, 4), ({None: 9, "de": 1, "en": 64, "fr": 65}, 4), ({"en": 700, "x": 3}, 1),
                                                 ({f"l{i:02}": 1 + i % 3 for i in range(20)}, 2)])
def test_equals_plain_tree(spark, sizes, block_levels):
    rows = [(k * 1000 + i, lang, digest(str(lang), str(i))) for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    found = {r.id: r for r in add_proofs(spark.createDataFrame(rows, "id long, lang string, leaf string"), "lang", "id", "leaf", block_levels)
             .withColumn("all", proof_digests(F.col("proof"))).withColumn("folded", fold(F.col("leaf"), F.col("proof"))).collect()}
    parts = {lang: plain_tree([d for _, l, d in sorted(rows, key=lambda r: r[0]) if l == lang]) for lang in sizes}
    order = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    root, above = plain_tree([parts[lang][0] for lang in order])
    assert len(found) == len(rows)
    for k, lang in enumerate(sizes):
        for i in range(sizes[lang]):
            r = found[k * 1000 + i]
            assert (r.subroot, r.root, r.folded) == (parts[lang][0], root, root)
            assert r["all"] == "".join(parts[lang][1][i] + above[order.index(lang)])


def test_row_digest_tells_null_from_empty_and_sees_bytes(spark):
    rows = spark.createDataFrame([(1, None, "é")], "id long, `a.b` string, text string")
    got = rows.select(row_digest(["id", "a.b", "text"]), row_digest(["text"], {"text": F.lit("")})).first()
    assert tuple(got) == (digest("1:1", "-", "2:é"), digest("0:"))


def test_changed_row_is_found_and_odd_rows_are_leaves(spark):
    rows = [(1, "en", "A"), (1, "en", "A"), (None, "en", None), (2, "EN", ""), (3, "", "b" * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("leaf", row_digest(["doc_id", "lang", "text"]))
    docs = docs.withColumn("a.b", F.lit(1)).withColumn("ROOT", F.lit("old")).withColumn("_i", F.lit(5))
    found = add_proofs(docs.drop("text"), "lang", "doc_id", "leaf")
    assert found.columns == ["doc_id", "lang", "leaf", "a.b", "_i", "subroot", "root", "proof"] and found.count() == 5
    assert found.where(fold(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 5
    assert found.where(fold(F.sha2("leaf", 256), F.col("proof")) == F.col("root")).count() == 0


def test_empty_table(spark):
    assert add_proofs(spark.createDataFrame([], "id long, lang string, leaf string"), "lang", "id", "leaf").collect() == []
