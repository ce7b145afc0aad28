"""Loads into the store after a stopped run, and with a label that was used before."""

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException

from skyledger import schemas
from skyledger.operators import checks
from skyledger.plans import ingest
from skyledger.plans.feeds import load_ticket_days
from skyledger.sources import read_table, scratch_folder
from skyledger.sources.store import BookingStore
from skyledger.streaming import signups as ingest_signups
from skyledger.streaming.signups import SignupStream


@pytest.fixture()
def store(spark, sf001):
    return BookingStore(spark, scratch_folder(spark, "store-test"), seed=sf001)


def test_leftover_record_of_a_stopped_run_does_not_block(spark, sf001, store):
    os.makedirs(os.path.join(store.location.removeprefix("file:"), "_commits", f"{1:012d}", "_temporary"))
    ingest.load_premium_enrollments(store, read_table(spark, sf001, "premium_enrollments"), batch="first")
    assert store.head().version == 1


def test_a_label_is_loaded_once(spark, sf001, store):
    enrollments = read_table(spark, sf001, "premium_enrollments")
    ingest.load_premium_enrollments(store, enrollments, batch="day")
    rows = store.table("premium_accounts").count()
    with pytest.raises(ValueError):
        ingest.load_premium_enrollments(store, enrollments, batch="day")
    assert store.table("premium_accounts").count() == rows


def test_a_sibling_folder_is_no_input(spark, sf001):
    folder = scratch_folder(spark, "sibling")
    read_table(spark, sf001, "airports").write.parquet(folder + "2/airports")
    BookingStore(spark, folder)._refuse_own_inputs(spark.read.parquet(folder + "2/airports"), folder)
    with pytest.raises(ValueError):
        BookingStore(spark, folder)._refuse_own_inputs(spark.read.parquet(folder + "2/airports"), folder + "2")


def test_requests_late_for_a_loaded_day_are_decided(spark, sf001, store):
    requests = read_table(spark, sf001, "ticket_requests")
    load_ticket_days(store, requests.where("request_seq % 2 = 0"))
    seqs = lambda df: sorted(r[0] for r in df.select("request_seq").collect())
    every = seqs(requests.select("request_seq").distinct())
    before = store.table("tickets").count()
    decided = load_ticket_days(store, requests)
    assert seqs(decided) == every
    assert decided.select("ticket_id").distinct().count() == len(every)
    after = store.table("tickets").count()
    assert after > before
    assert seqs(load_ticket_days(store, requests)) == every
    assert store.table("tickets").count() == after


def test_each_request_of_a_day_is_stored_once(spark, store):
    # Made-up requests of two days; the accounts and flights that some of them name don't exist.
    day = lambda d: dt.datetime(2024, 3, d, 23, 59)
    flight = store.table("flights").where("seats_free > 5").first()["flight_id"]
    given = [(1, 1, None, flight, "10"), (2, 1, None, None, "10"), (3, 1, -7, flight, "10"), (4, 2, None, -7, "10"), (5, 2, None, flight, "ten"), (5, 2, None, flight, "ten")]
    requests = spark.createDataFrame([(n, day(d), day(d), None, price, "Economy", "1", "Ann", None, account, named) for n, d, account, named, price in given],
                                     schemas.TICKET_REQUESTS)
    tickets, last, free = store.table("tickets").count(), store.counter("last_ticket_id"), store.table("flights").where(f"flight_id = {flight}").first()["seats_free"]
    decided = load_ticket_days(store, requests)
    assert sorted(tuple(r) for r in decided.selectExpr("request_seq", "ticket_id", "coalesce(reject_reason, '')", "day(batch_day)").collect()) == [
        (1, last + 1, "", 1), (2, last + 2, "not_null", 1), (3, last + 3, "missing_parent", 1), (4, last + 4, "missing_parent", 2), (5, last + 5, "bad_type", 2)]
    assert store.table("tickets").count() == tickets + 1 and store.quarantined("ticket_requests").count() == 2
    assert store.table("flights").where(f"flight_id = {flight}").first()["seats_free"] == free - 1
    files = spark.read.option("recursiveFileLookup", True).schema("request_seq long").parquet(f"{store.location}/daily")
    assert files.where("request_seq IS NOT NULL").count() == 5


def test_days_before_a_stop_stay_loaded(spark, sf001, store, monkeypatch):
    requests = read_table(spark, sf001, "ticket_requests").where("received_at < '2024-01-15'")
    publish, published = BookingStore.publish, []

    def stop_after_three(self, commit, batch=None):
        if len(published) == 3:
            raise RuntimeError("stopped")
        published.append(publish(self, commit, batch))
        return published[-1]

    with monkeypatch.context() as broken:
        broken.setattr(BookingStore, "publish", stop_after_three)
        with pytest.raises(RuntimeError):
            load_ticket_days(store, requests)
    assert store.head().version == 3 and len(store.batches()) == 3
    days = store.decisions().select("batch_day").distinct().count()
    assert days == 3 and store.table("tickets").where(f"ticket_id > {store.counter('last_ticket_id')}").count() == 0
    decided = load_ticket_days(store, requests)
    whole = load_ticket_days(BookingStore(spark, scratch_folder(spark, "whole"), seed=sf001), requests)
    columns = ["request_seq", "batch_day", "ticket_id", "reject_reason"]
    assert sorted(map(tuple, decided.select(columns).collect()), key=str) == sorted(map(tuple, whole.select(columns).collect()), key=str)


def test_streamed_signups_reach_the_accounts_and_share_ids_with_batch_loads(spark, sf001, store, tmp_path, monkeypatch):
    signups = read_table(spark, sf001, "account_signups").dropDuplicates(["signup_seq"])
    before, last = store.table("accounts").count(), store.counter("last_account_id")
    part = lambda i: signups.where(f"signup_seq % 3 = {i}")
    stream = lambda: SignupStream(store, str(tmp_path / "stream"), 2024)
    part(0).coalesce(1).write.parquet(str(tmp_path / "in" / "a"))
    real = ingest_signups.load_account_signups

    def load_then_stop(*args, **kwargs):
        real(*args, **kwargs)
        raise RuntimeError("stopped after the commit")

    with monkeypatch.context() as broken:
        broken.setattr(ingest_signups, "load_account_signups", load_then_stop)
        with pytest.raises(StreamingQueryException):
            stream().run(str(tmp_path / "in" / "*"))
    ingest.load_account_signups(store, part(1), 2024)
    part(2).coalesce(1).write.parquet(str(tmp_path / "in" / "b"))
    stream().run(str(tmp_path / "in" / "*"))
    outcomes = stream().outcomes()
    assert outcomes.count() == part(0).count() + part(2).count()
    ids = [r[0] for r in store.table("accounts").where(f"account_id > {last}").select("account_id").collect()]
    accepted = checks.validate_account_signups(signups, 2024).where("reject_reason IS NULL").count()
    assert sorted(ids) == list(range(last + 1, last + 1 + accepted)) and store.table("accounts").count() == before + accepted
