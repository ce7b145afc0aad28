"""A folder of the six stored tables that changes only by whole commits.

Layout under the store location::

    data/<write id>/<table>/        Parquet files written by one job
    quarantine/<write id>/<feed>/   rejected rows of that job, with reasons
    archive/<table>/write=<id>/     rows moved out of the live tables, in one folder for each month
    _commits/<version>-<id>/        JSON record of one commit

A commit record lists, for every table, the folders that make it up, plus the
id counters and a batch label. Jobs write all their folders first and the
commit record last, so readers, who always follow the newest record, see
either the previous tables or the new ones, never a mix. A job that fails
before its record is written leaves the store as it was; rerunning it starts
from the same tables. Appends add a folder to a table's list instead of
rewriting the table. Nothing is ever deleted in place.

Seat changes of flights are kept as small folders of ``(flight_id, taken)``
listed in ``seat_deltas`` and subtracted when flights are read, so a booking
batch writes work proportional to its size, not to the flights table;
:meth:`BookingStore.compact` folds them into a new flights folder.

A store can start from a seed folder of ``<table>.parquet`` datasets, which
then serves as version 0 without being copied.
"""

from __future__ import annotations

import json
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger import schemas
from skyledger.sources.tables import find_files, table_path, write_small_file

SEAT_DELTA = "flight_id long, taken long"
# Folders of one commit written at the same time (each is its own Spark job).
_MAX_CONCURRENT_WRITES = 8
COUNTERS = {"last_account_id": ("accounts", "account_id"), "last_ticket_id": ("tickets", "ticket_id")}


@dataclass
class Commit:
    version: int
    tables: dict[str, list[str]]
    counters: dict[str, int | None] = field(default_factory=dict)
    batch: str | None = None
    quarantine: dict[str, list[str]] = field(default_factory=dict)
    seat_deltas: list[str] = field(default_factory=list)
    pending: bool = False
    #: Folder with what the run of this commit decided on each request, if later runs need it.
    decisions: str | None = None
    #: Folder with what the load of this commit returned, so that a repeated call returns the same.
    outcome: str | None = None
    #: By table, the folders with rows that have been moved out of it.
    archive: dict[str, list[str]] = field(default_factory=dict)


def staged_folder(df: DataFrame) -> str | None:
    """The folder that a staged result was written to; none if it has no file."""
    files = df.inputFiles()
    return files[0].rpartition("/")[0] if files else None


def _plain(path: str) -> str:
    """A path without its scheme and trailing slash, to compare folders."""
    return re.sub("^[a-z0-9]+:/+", "/", path).rstrip("/")


class CommitConflict(RuntimeError):
    """Another run has committed meanwhile; decide again from the newest commit."""


class BookingStore:
    def __init__(self, spark: SparkSession, location: str, seed: str | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.seed = seed

    # ------------------------------------------------------------ reading

    def _records(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("version long, record string").json(f"{self.location}/_commits/*")
        except Exception as err:  # no commit folder yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def head(self) -> Commit:
        """The newest commit, or version 0 built from the seed folder."""
        records = self._records()
        row = None if records is None else records.orderBy(F.col("version").desc()).select("record").first()
        if row is not None:
            return Commit(**json.loads(row[0]))
        if self.seed is None:
            raise FileNotFoundError(f"no commit in {self.location} and no seed folder")
        return Commit(0, {n: [table_path(self.seed, n)] for n in schemas.STORED})

    def find_batch(self, batch: str) -> Commit | None:
        """The commit that loaded ``batch``, if any, so a batch is never loaded twice."""
        records = self._records()
        if records is None:
            return None
        for row in records.filter(F.get_json_object("record", "$.batch") == F.lit(batch)).select("record").collect():
            return Commit(**json.loads(row[0]))
        return None

    def refuse_repeat(self, batch: str | None) -> None:
        """Raise if ``batch`` is loaded already, before anything is written."""
        if batch and self.find_batch(batch):
            raise ValueError(f"batch {batch} is loaded already")

    def table(self, name: str, commit: Commit | None = None) -> DataFrame:
        commit = commit or self.head()
        df = self.spark.read.schema(schemas.STORED[name]).parquet(*commit.tables[name])
        if name == "flights" and commit.seat_deltas:
            taken = (self.spark.read.schema(SEAT_DELTA).parquet(*commit.seat_deltas)
                     .groupBy("flight_id").agg(F.sum("taken").alias("_taken")))
            df = (df.join(taken, "flight_id", "left")
                  .withColumn("seats_free", F.col("seats_free") - F.coalesce(F.col("_taken"), F.lit(0)))
                  .select(*schemas.FLIGHTS.fieldNames()))
        return df

    def tables(self, commit: Commit | None = None) -> dict[str, DataFrame]:
        commit = commit or self.head()
        return {n: self.table(n, commit) for n in schemas.STORED}

    def archived(self, name: str, commit: Commit | None = None) -> DataFrame:
        """All archived rows of a table with their ``month``; a filter on it reads the folders of that month alone."""
        schema = T.StructType([*schemas.STORED[name].fields, T.StructField("month", T.DateType())])
        paths = (commit or self.head()).archive.get(name)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.location}/archive/{name}").parquet(*paths).select(*schema.names)

    def counter(self, name: str, commit: Commit | None = None) -> int:
        """The last id issued; from the table's largest key when never recorded."""
        commit = commit or self.head()
        value = commit.counters.get(name)
        if value is not None:
            return int(value)
        table, key = COUNTERS[name]
        row = self.table(table, commit).agg(F.max(key)).first()
        return int(row[0]) if row is not None and row[0] is not None else 0

    def quarantined(self, feed: str, commit: Commit | None = None) -> DataFrame | None:
        paths = (commit or self.head()).quarantine.get(feed)
        return self.spark.read.parquet(*paths) if paths else None

    # ------------------------------------------------------------ writing

    def _refuse_own_inputs(self, df: DataFrame, target: str) -> None:
        for path in df.inputFiles():
            if f"{_plain(path)}/".startswith(f"{_plain(target)}/"):
                raise ValueError(f"refusing to write {target}: it is read by the data being written")

    def write(self, df: DataFrame, kind: str, name: str, write_id: str) -> str:
        """Write one folder of a pending commit and return its path."""
        path = f"{self.location}/archive/{name}/write={write_id}" if kind == "archive" else f"{self.location}/{kind}/{write_id}/{name}"
        self._refuse_own_inputs(df, path)
        out = (df.to(schemas.STORED[name]) if kind == "data" else df).write.mode("errorifexists")
        (out.partitionBy("month") if kind == "archive" else out).parquet(path)
        return path

    def _write_all(self, jobs: list[tuple[str, str, DataFrame]], write_id: str,
                   seats_taken: DataFrame | None) -> dict[tuple[str, str], str]:
        """Write every folder of one commit as concurrent Spark jobs.

        The folders are independent, so the scheduler runs their tasks side by
        side; a failed write raises here, before any commit record exists.
        """
        def seat_deltas() -> str:
            path = f"{self.location}/seat_deltas/{write_id}"
            seats_taken.select("flight_id", "taken").write.mode("errorifexists").parquet(path)
            return path

        calls = {(kind, name): partial(self.write, df, kind, name, write_id) for kind, name, df in jobs}
        if seats_taken is not None:
            calls[("seat_deltas", "")] = seat_deltas
        if len(calls) <= 1:
            return {k: f() for k, f in calls.items()}
        with ThreadPoolExecutor(max_workers=min(len(calls), _MAX_CONCURRENT_WRITES)) as pool:
            futures = {k: pool.submit(f) for k, f in calls.items()}
            return {k: fut.result() for k, fut in futures.items()}

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate result once and read it back, cutting its lineage."""
        path = f"{self.location}/staging/{uuid.uuid4().hex}/{name}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def commit(self, replace: dict[str, DataFrame] | None = None, append: dict[str, DataFrame] | None = None,
               quarantine: dict[str, DataFrame] | None = None, counters: dict[str, int] | None = None,
               batch: str | None = None, base: Commit | None = None, seats_taken: DataFrame | None = None,
               publish: bool = True, outcome: str | None = None,
               archive: dict[str, DataFrame] | None = None) -> Commit:
        """Write changed tables, seat changes and quarantined rows, then publish one commit record.

        With ``publish=False`` nothing becomes visible; the returned pending
        commit can be the base of further steps and be published at the end,
        so a multi-step load becomes visible all at once. ``archive`` holds rows
        that leave the live tables, each with its ``month``.
        """
        if set(replace or {}) & set(append or {}):
            raise ValueError("a table is either replaced or appended to in one commit")
        base = base or self.head()
        write_id = uuid.uuid4().hex
        jobs = ([("data", n, df) for n, df in (replace or {}).items()]
                + [("data", n, df) for n, df in (append or {}).items()]
                + [("quarantine", f, df) for f, df in (quarantine or {}).items()]
                + [("archive", n, df) for n, df in (archive or {}).items()])
        written = self._write_all(jobs, write_id, seats_taken)
        tables = {n: list(p) for n, p in base.tables.items()}
        deltas = list(base.seat_deltas)
        for name in replace or {}:
            tables[name] = [written[("data", name)]]
            if name == "flights":
                deltas = []
        for name in append or {}:
            tables[name] = tables[name] + [written[("data", name)]]
        if seats_taken is not None:
            deltas.append(written[("seat_deltas", "")])
        held = {k: list(v) for k, v in base.quarantine.items()} if base.pending else {}
        for feed in quarantine or {}:
            held[feed] = held.get(feed, []) + [written[("quarantine", feed)]]
        archived = {n: list(p) for n, p in base.archive.items()}
        for name in archive or {}:
            archived[name] = archived.get(name, []) + [written[("archive", name)]]
        merged = dict(base.counters)
        merged.update(counters or {})
        new = Commit(base.version + 1, tables, merged, batch, held, deltas, pending=True, outcome=outcome, archive=archived)
        return self.publish(new) if publish else new

    def publish(self, commit: Commit, batch: str | None = None) -> Commit:
        """Make a commit visible by writing its record; readers switch to it at once.

        Raises if another run has committed this version meanwhile. What a stopped run
        left behind never blocks it.
        """
        done = Commit(**{**commit.__dict__, "pending": False, "batch": batch or commit.batch})
        version = f"{self.location}/_commits/{done.version:012d}"
        if find_files(self.spark, f"{version}-*/*.json"):
            raise CommitConflict(f"{self.location} already has version {done.version}")
        write_small_file(self.spark, f"{version}-{uuid.uuid4().hex}", "record.json",
                         json.dumps({"version": done.version, "record": json.dumps(done.__dict__)}))
        return done

    def compact(self) -> Commit:
        """Fold recorded seat changes into a new flights folder."""
        head = self.head()
        if not head.seat_deltas:
            return head
        return self.commit(replace={"flights": self.table("flights", head)}, base=head, batch="compact")

    def decisions(self) -> DataFrame | None:
        """What all committed runs that keep their decisions decided, one row for each request."""
        records = self._records()
        if records is None:
            return None
        runs = records.select(F.get_json_object("record", "$.decisions").alias("d")).filter("d IS NOT NULL").distinct().collect()
        return self.spark.read.option("recursiveFileLookup", True).parquet(*[r["d"] for r in runs]) if runs else None

    def outcomes(self, prefix: str) -> list[str]:
        """Folders with the outcomes of all batches whose label starts with ``prefix``."""
        records = self._records()
        if records is None:
            return []
        found = records.where(F.startswith(F.get_json_object("record", "$.batch"), F.lit(prefix)))
        return [r[0] for r in found.select(F.get_json_object("record", "$.outcome")).collect()]

    def batches(self) -> set[str]:
        """Labels of all committed batches (read once from the commit log)."""
        records = self._records()
        if records is None:
            return set()
        labels = records.select(F.get_json_object("record", "$.batch").alias("b")).filter("b IS NOT NULL")
        return {r[0] for r in labels.collect()}


def rebuild_store(spark: SparkSession, tables: dict[str, DataFrame], location: str) -> DataFrame:
    """Write the six tables under their declared schemas into a new store.

    Refuses a location that any input reads from. Returns one row per table
    with the number of rows written; the id counters restart at the largest
    account and ticket ids written.
    """
    store = BookingStore(spark, location)
    for name, df in tables.items():
        store._refuse_own_inputs(df, store.location)
    write_id = uuid.uuid4().hex
    paths = {n: [store.write(tables[n], "data", n, write_id)] for n in schemas.STORED}
    written = Commit(0, paths)
    counts = {n: store.table(n, written).count() for n in schemas.STORED}
    counters = {c: store.counter(c, written) for c in COUNTERS}
    store.publish(Commit(1, paths, counters, "rebuild"))
    return spark.createDataFrame([(n, counts[n]) for n in schemas.STORED], "table_name string, rows bigint")
