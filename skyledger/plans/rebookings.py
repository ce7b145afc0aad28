"""Load ticket requests and rebook those that found their flight sold out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import checks, inventory
from skyledger.operators import ingest as ops
from skyledger.operators.rebooking import rebook
from skyledger.plans.ingest import TICKET_DECISIONS_SQL, open_store
from skyledger.sources import read_table
from skyledger.sources.store import BookingStore, Commit, staged_folder


def load_with_rebooking(store: BookingStore, requests: DataFrame, schedule: DataFrame, batch: str) -> tuple[DataFrame, Commit]:
    """Load requests, then give sold-out ones the seats left on other flights of their route.

    Tickets of both kinds, the seats they take, the requests without a seat and the last
    ticket id become visible in one commit, so a run that fails leaves the store as it
    was. A ``batch`` that is loaded already is not loaded again; its outcome is returned.
    """
    known = store.find_batch(batch)
    if known:
        return store.spark.read.parquet(known.outcome), known
    base = store.head()
    last = store.counter("last_ticket_id", base)
    flights = store.table("flights", base)
    decided = store.stage(ops.decide_ticket_requests(requests, flights, store.table("accounts", base), last), "ticket_decisions")
    admitted = ops.admitted_tickets(decided)
    last = decided.agg(F.max("ticket_id")).first()[0] or last
    sold_out = F.col("reject_reason") == checks.SOLD_OUT
    outcome = store.stage(rebook(decided.where(sold_out), inventory.decrement_seats(flights, admitted), schedule, last), "rebookings")
    moved = outcome.where("new_flight_id IS NOT NULL")
    tickets = admitted.unionByName(moved.withColumn("flight_id", F.col("new_flight_id")).select(*admitted.columns))
    rejected = decided.where(~sold_out).unionByName(outcome.where("new_flight_id IS NULL").drop("new_flight_id"))
    commit = store.commit(append={"tickets": tickets}, seats_taken=tickets.groupBy("flight_id").agg(F.count(F.lit(1)).alias("taken")),
                          quarantine={"ticket_requests": rejected}, counters={"last_ticket_id": moved.agg(F.max("ticket_id")).first()[0] or last},
                          batch=batch, base=base, outcome=staged_folder(outcome))
    return outcome, commit


def rebook_sold_out_requests(spark: SparkSession, root: str, store_location: str | None = None) -> DataFrame:
    """The new flight and ticket of every request of ``root`` that found its flight sold out."""
    outcome, _ = load_with_rebooking(open_store(spark, root, store_location), read_table(spark, root, "ticket_requests"),
                                     read_table(spark, root, "flight_schedule"), batch=f"rebooking:{root}")
    return outcome.select("request_seq", "flight_id", "new_flight_id", "ticket_id")


# Reference SQL (DuckDB) for the job above.
REBOOK_SOLD_OUT_REQUESTS_SQL = f"""
WITH d AS ({TICKET_DECISIONS_SQL}),
f AS (
  SELECT DISTINCT ON (flight_id) flight_id, departure_code, arrival_code,
         seats_free - (SELECT count(*) FROM d WHERE reject_reason IS NULL AND d.flight_id = flights.flight_id) AS free
  FROM flights),
line AS (
  SELECT f.*, sum(free) OVER (PARTITION BY departure_code, arrival_code
                              ORDER BY s.departure_date NULLS LAST, f.flight_id ROWS UNBOUNDED PRECEDING) AS through
  FROM f LEFT JOIN (SELECT DISTINCT ON (flight_id) * FROM flight_schedule) s ON f.flight_id = s.flight_id WHERE free > 0),
r AS (
  SELECT d.request_seq, d.flight_id, q.received_at, departure_code, arrival_code,
         row_number() OVER (PARTITION BY departure_code, arrival_code ORDER BY q.received_at, d.request_seq) AS k
  FROM d JOIN f ON d.flight_id = f.flight_id
  JOIN (SELECT DISTINCT ON (request_seq) * FROM ticket_requests) q ON q.request_seq = d.request_seq
  WHERE d.reject_reason = 'sold_out'),
m AS (
  SELECT r.*, line.flight_id AS new_flight_id
  FROM r LEFT JOIN line ON r.departure_code = line.departure_code AND r.arrival_code = line.arrival_code
                       AND r.k > line.through - line.free AND r.k <= line.through)
SELECT request_seq, flight_id, new_flight_id,
       CASE WHEN new_flight_id IS NOT NULL THEN (SELECT max(ticket_id) FROM d)
            + row_number() OVER (PARTITION BY new_flight_id IS NULL ORDER BY received_at, request_seq) END AS ticket_id
FROM m
"""
