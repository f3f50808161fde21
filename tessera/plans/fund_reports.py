"""Fund-level views of the landed monthly reports: missing months and the membership trend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera import workspace
from tessera.functions.casts import to_int32
from tessera.plans.monthly_report import read_feed
from tessera.sinks.tables import overwrite_table

# Characters that never belong to a fund code: ASCII whitespace and the no-break space.
CODE_SPACES = " \t\n\r\f\v\u00a0"
LAST_MONTH_DUE = (2025, 12)


def fund_code(entity: str) -> Column:
    """A fund's code from the name it reports under, so that every spelling is one fund."""
    return F.upper(F.translate(F.col(entity), CODE_SPACES, ""))


def fund_months(feed: DataFrame) -> DataFrame:
    """``fund_code``, ``yr``, ``mo``, ``members``, ``rec_id`` and ``_month`` (months since
    year 0) of every record with a usable fund code and calendar month."""
    typed = feed.select(
        fund_code("entity").alias("fund_code"),
        to_int32("yr").alias("yr"),
        to_int32("mo").alias("mo"),
        to_int32("members").alias("members"),
        "rec_id",
    )
    usable = typed.filter((F.col("fund_code") != "") & F.col("yr").isNotNull() & F.col("mo").between(1, 12))
    return usable.withColumn("_month", F.col("yr").cast("bigint") * 12 + F.col("mo") - 1)


def missing_months(feed: DataFrame, last_due: tuple[int, int]) -> DataFrame:
    """Longest runs of months without a report per fund, after its first reported month and
    up to ``last_due`` (year, month). Reports are reduced to distinct months before the
    window, so a fund that sends many records weighs no more than its months."""
    due = last_due[0] * 12 + last_due[1] - 1
    months = fund_months(feed).filter(F.col("_month") <= due).select("fund_code", "_month").distinct()
    following = F.lead("_month", 1, due + 1).over(Window.partitionBy("fund_code").orderBy("_month"))
    gaps = months.withColumn("_next", following).filter(F.col("_next") > F.col("_month") + 1)
    first, last = F.col("_month") + 1, F.col("_next") - 1
    return gaps.select(
        "fund_code",
        F.floor(first / 12).cast("int").alias("from_yr"),
        (F.pmod(first, F.lit(12)) + 1).cast("int").alias("from_mo"),
        F.floor(last / 12).cast("int").alias("to_yr"),
        (F.pmod(last, F.lit(12)) + 1).cast("int").alias("to_mo"),
        (last - first + 1).alias("months"),
    )


def members_trend(feed: DataFrame) -> DataFrame:
    """Members per fund and month from the earliest record, with the change from the month
    before and from the same month a year before; NULL where that month is unknown."""
    monthly = fund_months(feed).groupBy("fund_code", "yr", "mo", "_month").agg(
        F.min_by("members", "rec_id").alias("members")
    )
    by_month = Window.partitionBy("fund_code").orderBy("_month")
    now = F.col("members").cast("bigint")

    def change(months: int) -> Column:
        return now - F.first("members").over(by_month.rangeBetween(-months, -months))

    return monthly.select(
        "fund_code", "yr", "mo", "members", change(1).alias("month_change"), change(12).alias("year_change")
    )


def fund_report_gaps(spark: SparkSession, sf_dir: str, last_due: tuple[int, int] = LAST_MONTH_DUE) -> DataFrame:
    """Months that each fund failed to report, as one row per gap."""
    return missing_months(read_feed(spark, sf_dir), last_due)


def fund_monthly_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The membership trend per fund, written as a gold table by full overwrite and read back."""
    path = workspace.new_area(spark, "fund_monthly_trend") + "/gold"
    overwrite_table(members_trend(read_feed(spark, sf_dir)), path, num_partitions=None)
    return spark.read.parquet(path)
