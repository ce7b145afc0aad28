"""A stored snapshot of bookable flights, replaced whole on refresh.

Each build writes a new folder and then a small record naming it; readers
follow the newest record, so they see the old or the new copy, never a
partly written one. Reads return the stored rows, never a recomputation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.operators.lookups import bookable_flights


class BookableSnapshot:
    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def _versions(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("version long, folder string").json(f"{self.location}/_versions/*")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def current_folder(self) -> str | None:
        versions = self._versions()
        row = None if versions is None else versions.orderBy(F.col("version").desc()).first()
        return None if row is None else row["folder"]

    def refresh(self, flights: DataFrame) -> DataFrame:
        """Recompute the snapshot from ``flights`` as they are now and switch to it."""
        versions = self._versions()
        last = None if versions is None else versions.agg(F.max("version")).first()[0]
        version = (last or 0) + 1
        folder = f"{self.location}/data/{uuid.uuid4().hex}"
        bookable_flights(flights).to(schemas.FLIGHTS).write.mode("errorifexists").parquet(folder)
        (self.spark.createDataFrame([(version, folder)], "version long, folder string").coalesce(1)
         .write.mode("errorifexists").json(f"{self.location}/_versions/{version:012d}"))
        return self.read()

    build = refresh

    def read(self) -> DataFrame:
        folder = self.current_folder()
        if folder is None:
            raise FileNotFoundError(f"no snapshot built in {self.location}")
        return self.spark.read.schema(schemas.FLIGHTS).parquet(folder)
