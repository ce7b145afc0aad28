"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.operators.keys import number_in_order

#: A word that only white space separates, and what separates them.
PRINTED_WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def kept_columns(df: DataFrame, added: Iterable[str]) -> list[str]:
    """The columns of ``df``, quoted, that don't clash with the ``added`` ones."""
    taken = {name.lower() for name in added}
    return [quoted(name) for name in df.columns if name.lower() not in taken]


def text_of(column: str) -> Column:
    """The text, with NULL read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def map_in_arrow(df: DataFrame, run: Callable, schema: T.StructType) -> DataFrame:
    """``mapInArrow`` for columns of any name: those with dots or blanks travel under plain names."""
    plain = {name: f"_column{i}" for i, name in enumerate(df.columns) if not name.isidentifier()}
    sent = df.select(*[F.col(quoted(c)).alias(plain.get(c, c)) for c in df.columns])
    found = sent.mapInArrow(run, T.StructType([T.StructField(plain.get(f.name, f.name), f.dataType) for f in schema]))
    return found.select(*[F.col(plain.get(f.name, f.name)).alias(f.name) for f in schema])


def printed_words(text: Column) -> Column:
    """The words of a text that white space separates."""
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def with_unique_key(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Add ``_id``, a number that no two rows share and that puts them in the order of ``key``.

    That is the key itself unless rows repeat or lack it; then rows are numbered by key
    (NULL first) and text.
    """
    if docs.groupBy(key).count().where(F.col(key).isNull() | (F.col("count") > 1)).isEmpty():
        return docs.withColumn("_id", F.col(key).cast("long"))
    return number_in_order(docs, [key, text], 0, "_id")
