"""Learning jobs: every flight or request is scored, and the held-out score beats a constant guess."""

import os

import pytest
from pyspark.sql import functions as F

from skyledger.operators import learning
from skyledger.operators.common import distinct_flights
from skyledger.sources import read_tables


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_sellout_scores_every_flight(spark, root):
    flights, airlines, requests = read_tables(spark, root, "flights", "airlines", "ticket_requests")
    fitted = learning.predict_sellout(flights, airlines, requests)
    scored = fitted.scored
    assert scored.count() == distinct_flights(flights).count()
    bounds = scored.agg(F.min("sellout_probability").alias("lo"), F.max("sellout_probability").alias("hi")).first()
    assert 0.0 <= bounds.lo <= bounds.hi <= 1.0
    assert fitted.held_out_metric > 0.5


def test_fare_predicts_every_request(spark, root):
    tickets, flights, airlines, requests = read_tables(spark, root, "tickets", "flights", "airlines", "ticket_requests")
    fitted = learning.predict_fare(tickets, flights, airlines, requests)
    assert fitted.scored.count() == requests.dropDuplicates(["request_seq"]).count()
    assert fitted.held_out_metric > 0.0


def test_no_task_gets_more_rows_than_the_limit_to_fit(spark, monkeypatch):
    monkeypatch.setattr(learning, "ROWS_PER_TASK", 100)
    rows = learning.in_even_tasks(spark.range(0, 10_000, 1, 2))
    assert max(r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()) <= 110
    assert rows.count() == 10_000 and learning.in_even_tasks(rows.limit(50)).count() == 50
