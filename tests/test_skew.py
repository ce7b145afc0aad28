"""Joins with hot keys: right rows, and no task that gets a whole hot key."""

import pytest
from pyspark.sql import functions as F

from skyledger.operators import checks, skew
from skyledger.operators.keys import number_in_order
from skyledger.operators.skew import join_unique


@pytest.fixture(autouse=True)
def heavy_tables(monkeypatch):
    """Treat the small tables made here like heavy ones."""
    monkeypatch.setattr(skew, "LIGHT_BYTES", 0)
    monkeypatch.setattr(skew, "LIGHT_ROWS", 50)


@pytest.fixture
def plain_joins(spark):
    """No small side is broadcast by itself and no partition is resized, as with huge tables."""
    held = {name: spark.conf.get(name) for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    for name, value in held.items():
        spark.conf.set(name, value)


def test_rows_match_a_plain_join(spark):
    rows = [(i, {0: 1, 1: 1, 2: None, 3: 99, 4: 2}[i % 5]) for i in range(500)]  # 1 is hot and known, 99 hot and unknown
    df = spark.createDataFrame(rows, "id long, key long")
    partners = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "key long, name string")
    for how in ("left", "inner"):
        got = join_unique(df, partners, "key", ["id"], how)
        want = df.join(partners, "key", how).select("id", "key", "name")
        assert got.columns == want.columns and sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert join_unique(df.where("false"), partners, "key", ["id"]).count() == 0
    assert join_unique(df, partners.where("false"), "key", ["id"]).where("name IS NULL").count() == 500


def _largest_share(df):
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    return max(sizes) / sum(sizes)


def test_no_task_gets_a_whole_hot_key(spark, plain_joins):
    rows = spark.range(400_000).withColumn("key", F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id"))).repartition(20)
    partners = spark.range(0, 400_000, 3).select(F.col("id").alias("key"), F.lit(1).alias("known"))
    assert _largest_share(rows.join(partners, "key", "left")) > 0.5
    assert _largest_share(join_unique(rows, partners, "key", ["id"])) < 0.25


def _optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_hot_flights_are_found_without_joining_the_accounts_again(spark, tmp_path):
    spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "account_id long, nickname string").write.parquet(str(tmp_path / "accounts"))
    accounts = spark.read.parquet(str(tmp_path / "accounts"))
    flights = spark.createDataFrame([(5, 9), (5, 9), (6, 0)], "flight_id long, seats_free long")
    given = [(i, (1, 2, 3, None)[i % 4], (5, 6, 7, None, 5)[i % 5]) for i in range(400)]
    flagged = checks.with_parent_flags(spark.createDataFrame(given, "request_seq long, account_id long, flight_id long"), accounts, flights)
    assert _optimized(flagged).count("nickname") == 1
    assert {tuple(r) for r in flagged.collect()} == {
        (i, a, f, True if a in (1, 2) else None, {5: 9, 6: 0}.get(f), True if f in (5, 6) else None) for i, a, f in given}
    assert flagged.count() == 400


def test_rows_are_read_without_their_numbers_where_these_are_not_needed(spark):
    numbered = number_in_order(spark.range(100).withColumn("key", F.col("id") % 3), ["key", "id"], 10, "n")
    assert "Join" not in _optimized(numbered.groupBy("key").count())
    assert [r["n"] for r in numbered.orderBy("key", "id").collect()] == [*range(11, 111)]


def test_light_tables_are_joined_as_usual(spark, monkeypatch):
    monkeypatch.setattr(skew, "LIGHT_BYTES", 1 << 20)
    df = spark.createDataFrame([(1, 7), (2, None)], "id long, key long")
    assert sorted(map(tuple, join_unique(df, spark.createDataFrame([(7, "a")], "key long, name string"), "key", ["id"]).collect())) == [(1, 7, "a"), (2, None, None)]


@pytest.mark.parametrize("light", [0, 1 << 40])
def test_many_partners_are_not_broadcast(spark, monkeypatch, tmp_path, light):
    monkeypatch.setattr(skew, "LIGHT_BYTES", light)
    spark.range(400_000).select(F.xxhash64("id").alias("key"), F.lit(True).alias("known")).write.parquet(str(tmp_path / "partners"))
    joined = join_unique(spark.range(10).withColumn("key", F.xxhash64("id")), spark.read.parquet(str(tmp_path / "partners")), "key", ["id"])
    assert "SortMergeJoin" in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.where("known").count() == 10


def test_enrollments_keep_only_the_accounts_that_they_name(spark):
    enrolled = spark.createDataFrame([(1, 1, 5, "10"), (2, 2, 6, "10"), (3, 3, 5, "20"), (4, 4, 7, "5"), (5, 5, None, "5")],
                                     "enroll_seq long, received_at long, account_id long, discount_pct string")
    decided = checks.validate_premium_enrollments(enrolled, spark.createDataFrame([(7, 1)], "account_id long, discount_pct long"),
                                                  spark.createDataFrame([(5,), (7,), (8,)], "account_id long"))
    assert {r.enroll_seq: r.reject_reason for r in decided.collect()} == {1: None, 2: "missing_parent", 3: "duplicate_key", 4: "duplicate_key", 5: "not_null"}
    assert "LeftSemi" in decided._jdf.queryExecution().optimizedPlan().toString()
