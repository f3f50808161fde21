"""Helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera import workspace

#: White space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACE_CLASS = r"[\x20\x09-\x0D]"


def keep(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the session's shared checkpoint folder and read back.

    Cuts the lineage, so nothing above it runs twice, and survives the loss of executors.
    Reading back also gives Catalyst the true size, on which it bases its choice of joins.
    """
    path = workspace.new_area(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """Array of the words of ``text``; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_CLASS), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]
