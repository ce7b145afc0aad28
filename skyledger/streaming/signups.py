"""Account sign-ups loaded into the booking store as they arrive on a stream.

Each micro-batch goes through the batch load: it is validated with a fixed
``as_of_year``, and one commit appends the accepted accounts, files the rejected
sign-ups and advances the store's id counter. Batch loads and streams draw their ids
from that same counter, so none is issued twice. The commit is labelled with the
stream and the micro-batch; one that is replayed after a stop finds its label and is
neither lost nor repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.plans.ingest import load_account_signups
from skyledger.sources.store import BookingStore, CommitConflict
from skyledger.sources.tables import materialize

OUTCOMES = "signup_seq long, account_id long, reject_reason string"


class SignupStream:
    """Loads sign-ups into ``store``; ``location`` holds the stream's checkpoint and names it."""

    def __init__(self, store: BookingStore, location: str, as_of_year: int | None = None):
        self.store = store
        self.location = location.rstrip("/")
        self.as_of_year = as_of_year

    def _load(self, batch: DataFrame, batch_id: int) -> None:
        label = f"{self.location}#{batch_id}"
        batch = materialize(batch, "signups")  # read once, also when it turns out to be loaded: that keeps the stream's state
        while self.store.find_batch(label) is None:
            try:
                load_account_signups(self.store, batch, self.as_of_year, batch=label)
            except CommitConflict:  # another load was faster: decide again on top of it
                continue

    def run(self, landing: str, glob: str | None = None, files_per_batch: int | None = None) -> None:
        """Load all sign-ups that have landed, in whatever order, and stop."""
        reader = self.store.spark.readStream.schema(schemas.ACCOUNT_SIGNUPS)
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        fresh = reader.parquet(landing).dropDuplicates(["signup_seq", "received_at"])
        query = (fresh.writeStream.foreachBatch(self._load)
                 .option("checkpointLocation", f"{self.location}/_checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def outcomes(self) -> DataFrame:
        """One row per sign-up: its new ``account_id``, or the ``reject_reason``."""
        spark, folders = self.store.spark, [f for f in self.store.outcomes(f"{self.location}#") if f]
        found = spark.read.parquet(*folders) if folders else spark.createDataFrame([], OUTCOMES)
        return found.select("signup_seq", F.when(F.col("reject_reason").isNull(), F.col("account_id")).alias("account_id"), "reject_reason")
