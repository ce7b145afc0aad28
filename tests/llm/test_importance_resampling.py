"""Importance resampling against a plain version over small tables."""

import collections
import hashlib
import math
import re
import zlib

from pyspark.sql import functions as F

from skyledger.llm.importance_resampling import resample, run_buckets


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def runs(text):
    w = words(text)
    return [zlib.crc32(" ".join(w[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(w) - n + 1)]


def plain(rows, target, percent):
    corpus, wanted = (collections.Counter(b for t in texts for b in runs(t)) for texts in ([t for _, t in rows], target))
    size, wanted_size = sum(corpus.values()), sum(wanted.values())
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (size + 10000) / ((corpus[b] + 1) * (wanted_size + 10000)))) for b in range(10000)}
    found = {}
    for key, text in rows:
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in runs(text))
        found[key] = [len(runs(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    long = sorted((-found[key][2], key) for key, text in rows if len(words(text)) >= 20)
    for rank, (_, key) in enumerate(long[:len(long) * percent // 100], 1):
        found[key][3] = rank
    return found


def test_equals_plain_version(spark):
    like = "Rivers carry water from the Hills to the sea; boats follow them, É and 日本 too. "
    rows = [(i, (like if i % 9 == 0 else "") + " ".join(f"w{i * k % 50}" for k in range(i % 40))) for i in range(300)]
    rows += [(300, None), (301, ""), (302, " ,.- "), (303, "one"), (304, "Two-words"), (305, "w1, w2 " * 60_000)]
    target = [like, like + like, None, "the sea"]
    got = resample(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), spark.createDataFrame([(t,) for t in target], "text string"), percent=20)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in got.collect()} == plain(rows, target, 20)
    best = got.where("rank <= 10").agg(F.count_if(F.col("doc_id") % 9 == 0)).first()[0]
    assert best >= 8


def test_runs_do_not_cross_separators_wrongly():
    n, buckets = run_buckets("--A b,\n\tC--".encode())
    assert (n, sorted(buckets)) == (3, sorted(zlib.crc32(x) % 10000 for x in (b"a", b"b", b"c", b"a b", b"b c", b"a b c")))


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "x " * 30), (7, "x " * 30), (7, "x " * 30)], "doc_id long, text string")
    docs = docs.withColumn("a.b", F.lit(1)).withColumn("RANK", F.lit("old")).withColumn("_score", F.lit(2))
    empty = docs.where("false")
    found = resample(docs, empty, percent=100)
    assert found.columns == ["doc_id", "a.b", "_score", "n_features", "weight", "score", "rank"]
    assert sorted(r["rank"] for r in found.collect()) == [1, 2, 3]
    assert resample(empty, docs).count() == 0
