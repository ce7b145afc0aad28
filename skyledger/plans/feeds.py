"""Whole loads: every feed into the store in one visible step, and daily ticket loads."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.operators import ingest as decide
from skyledger.plans.ingest import load_account_signups, load_premium_enrollments, load_ticket_requests, open_store
from skyledger.plans.upkeep import load_reference_files
from skyledger.sources import read_table
from skyledger.sources.store import BookingStore, Commit

DAY_LABEL = "ticket-day:"


def table_sizes(store: BookingStore, commit: Commit | None = None) -> DataFrame:
    """Distinct rows per stored table.

    Where no key comes twice, no row does either, and only the keys need to be compared.
    Whole rows are compared in the other tables alone. The first column is the key.
    """
    tables = {n: store.table(n, commit) for n in schemas.STORED}
    # Keys are sorted in a fixed number of partitions: they take few bytes on their way, so Spark would put too many into one task.
    parts = int(store.spark.conf.get("spark.sql.shuffle.partitions"))
    counts = []
    for name, df in tables.items():
        key = df.columns[0]
        nth = F.row_number().over(Window.partitionBy(key).orderBy(key))
        counts.append(df.select(key).repartition(parts, key).select(nth.alias("nth"))
                      .agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"), F.max("nth").alias("most")))
    sizes = [(r["table_name"], tables[r["table_name"]].distinct().count() if r["rows"] and r["most"] > 1 else r["rows"])
             for r in reduce(DataFrame.unionByName, counts).collect()]
    return store.spark.createDataFrame(sizes, "table_name string, rows bigint")


def load_all_feeds(store: BookingStore, root: str, as_of_year: int | None = None,
                   batch: str | None = None) -> Commit:
    """Reference files, then sign-ups, enrollments and ticket requests, each on the result of the last.

    Every step writes its folders as a pending commit; the last one is
    published, so readers see the store before the load or after all of it.
    A batch label already committed is not loaded again.
    """
    spark = store.spark
    if batch is not None and batch in store.batches():
        return store.find_batch(batch)
    signups = read_table(spark, root, "account_signups")
    _, c = load_reference_files(store, read_table(spark, root, "airports"), read_table(spark, root, "airlines"),
                                read_table(spark, root, "flights"), publish=False)
    _, c = load_account_signups(store, signups, as_of_year, base=c, publish=False)
    _, c = load_premium_enrollments(store, read_table(spark, root, "premium_enrollments"), base=c, publish=False)
    _, c = load_ticket_requests(store, read_table(spark, root, "ticket_requests"), base=c, publish=False)
    return store.publish(c, batch=batch)


def load_booking_store_from_feeds(spark: SparkSession, root: str, as_of_year: int | None = None,
                                  store_location: str | None = None) -> DataFrame:
    """Load every feed of ``root`` into a store seeded from it; report table sizes."""
    store = open_store(spark, root, store_location)
    commit = load_all_feeds(store, root, as_of_year, batch=f"feeds:{root}")
    return table_sizes(store, commit)


def load_ticket_days(store: BookingStore, requests: DataFrame) -> DataFrame:
    """Ingest ticket requests in daily batches by UTC receipt day, one commit per day.

    Requests of committed days are skipped, so a stopped run resumes at the first
    day not committed and none is loaded twice. Requests that arrive
    after their day was committed are loaded as a further part of that day. The
    result holds every request ever decided. The remaining requests are
    decided in one pass against the state left by the committed ones: since
    requests are decided in order of receipt, that equals deciding them day
    after day. Each day's commit record adds that day's tickets, seat changes
    and quarantined requests together and advances the ticket counter. Days are
    published one after another, so those before a stop stay loaded.
    """
    spark = store.spark
    done = {b[len(DAY_LABEL):] for b in store.batches() if b.startswith(DAY_LABEL)}
    dated = requests.withColumn("batch_day", F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int")))
    earlier = store.decisions()
    if earlier is not None:
        known = earlier.select(F.col("request_seq").alias("_known"))
        dated = dated.join(known, F.col("request_seq").eqNullSafe(F.col("_known")), "left_anti")
    head = store.head()
    last = store.counter("last_ticket_id", head)
    run = uuid.uuid4().hex
    base = f"{store.location}/daily/{run}"
    fresh = decide.decide_ticket_requests(dated, store.table("flights", head), store.table("accounts", head), last)
    # Every request is stored once: a day's tickets and its quarantined requests are the two parts of its decisions.
    # Rebalancing puts a day into few files, and one with very many requests into several. batch_day stays a column too.
    (fresh.withColumns({"day": F.col("batch_day"), "rejected": F.col("reject_reason").isNotNull()}).hint("rebalance", "day")
     .write.partitionBy("day", "rejected").parquet(base + "/decisions"))
    decided = spark.read.schema(fresh.schema).option("recursiveFileLookup", True).parquet(base + "/decisions")
    (decided.filter(F.col("reject_reason").isNull()).groupBy("batch_day", "flight_id").agg(F.count(F.lit(1)).alias("taken"))
     .hint("rebalance", "batch_day").write.partitionBy("batch_day").parquet(base + "/seat_deltas"))
    days = (decided.groupBy("batch_day")
            .agg(F.max("ticket_id").alias("last_id"),
                 F.max(F.col("reject_reason").isNull().cast("int")).alias("any_admitted"),
                 F.max(F.col("reject_reason").isNotNull().cast("int")).alias("any_rejected"))
            .orderBy("batch_day").collect())
    commit = head
    for day in days:
        d = day["batch_day"].isoformat()
        tables = {n: list(p) for n, p in commit.tables.items()}
        deltas = list(commit.seat_deltas)
        if day["any_admitted"]:
            tables["tickets"].append(f"{base}/decisions/day={d}/rejected=false")
            deltas.append(f"{base}/seat_deltas/batch_day={d}")
        held = {"ticket_requests": [f"{base}/decisions/day={d}/rejected=true"]} if day["any_rejected"] else {}
        counters = {**commit.counters, "last_ticket_id": int(day["last_id"])}
        label = DAY_LABEL + d + (f"+{run}" if d in done else "")
        commit = store.publish(Commit(commit.version + 1, tables, counters, label, held, deltas, decisions=f"{base}/decisions/day={d}",
                                      archive=commit.archive))
    return decided if earlier is None else decided.unionByName(earlier)


def daily_ticket_loads(spark: SparkSession, root: str, store_location: str | None = None) -> DataFrame:
    """Daily ticket loads of the request feed of ``root`` into a store seeded from it."""
    store = open_store(spark, root, store_location)
    decided = load_ticket_days(store, read_table(spark, root, "ticket_requests"))
    return decided.select("request_seq", "batch_day", "ticket_id", "reject_reason")


# Reference SQL (DuckDB) for the jobs above.
def _daily_sql() -> str:
    from skyledger.plans.ingest import TICKET_DECISIONS_SQL
    return f"""
SELECT d.request_seq, CAST(r.received_at AT TIME ZONE 'UTC' AS DATE) AS batch_day, d.ticket_id, d.reject_reason
FROM ({TICKET_DECISIONS_SQL}) d JOIN (SELECT DISTINCT ON (request_seq) * FROM ticket_requests) r
  ON d.request_seq = r.request_seq
"""


DAILY_TICKET_LOADS_SQL = _daily_sql()
