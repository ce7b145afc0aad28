"""Table locations and schema-checked reads.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads always apply the declared schema from :mod:`skyledger.schemas`.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table or feed with its declared schema, never inferred."""
    return spark.read.schema(schemas.ALL[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder for the files one job writes.

    It lies in the shared folder that the session names in ``spark.checkpoint.dir``,
    or else in its warehouse.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_scratch"
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Used where a result feeds several later steps and must be the same in
    each, such as positions taken after a range shuffle; it also cuts lineage.
    ``options`` go to the Parquet writer.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.options(**options or {}).parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def materialized_for_now(spark: SparkSession, purpose: str) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Like :func:`materialize`, for results that nothing reads after the ``with`` block: their files are removed then."""
    folder = scratch_folder(spark, purpose)

    def written(df: DataFrame, name: str) -> DataFrame:
        path = f"{folder}/{name}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    try:
        yield written
    finally:
        files, path = _file_system(spark, folder)
        files.delete(path, True)


def _file_system(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def find_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern, on whatever storage it names."""
    files, path = _file_system(spark, pattern)
    return [str(f.getPath()) for f in files.globStatus(path) or []]


def write_small_file(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write a text of a few KB without a Spark job. Readers see the whole file or none."""
    files, hidden = _file_system(spark, f"{folder}/_{name}")
    out = files.create(hidden, False)
    out.write(bytearray(text.encode()))
    out.close()
    if not files.rename(hidden, _file_system(spark, f"{folder}/{name}")[1]):
        raise OSError(f"could not write {folder}/{name}")
