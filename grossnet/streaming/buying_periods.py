"""Each customer's periods of steady buying, kept from the invoice feed.

A period is a longest run of invoices in which each is dated fewer than ``gap`` days
after the one before. The stream adds up invoices and units per customer and
day, which no order or lateness changes. An invoice that comes late and fills a gap
therefore joins two periods when they are next read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grossnet.functions.fiscal import month_start
from grossnet.sources.model import SCHEMAS
from grossnet.streaming.month_log import MonthLog
from grossnet.streaming.state import state_on_disk

GAP_DAYS = 30


def _per_day(rows: DataFrame) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in ("invoices", "units")]
    return rows.groupBy("customer_code", "invoice_date", "month").agg(*sums)


def _log(spark: SparkSession, state: str) -> MonthLog:
    return MonthLog(spark, f"{state}/days", "customer_code long, invoice_date date, invoices long, units long", _per_day)


def run_buying_periods(spark: SparkSession, feed: str, state: str, files_per_batch: int | None = None) -> None:
    """Add all new invoices in ``feed`` to the days under ``state``, and stop; a later run goes on from there.

    An invoice delivered again, however late, counts once: the ids seen are kept in state on disk.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        units = F.aggregate("lines", F.lit(0).cast("long"), lambda total, line: total + F.coalesce(line.quantity, F.lit(0)))
        rows = batch.select("customer_code", "invoice_date", month_start("invoice_date").alias("month"), F.lit(1).alias("invoices"), F.coalesce(units, F.lit(0)).alias("units"))
        _log(spark, state).add(_per_day(rows), batch_id)

    reader = spark.readStream.schema(SCHEMAS["fact_invoices"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    with state_on_disk(spark):
        writer = reader.parquet(feed).dropDuplicates(["invoice_id"]).writeStream.foreachBatch(write)
        writer.option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True).start().awaitTermination()


def read_buying_periods(spark: SparkSession, state: str, gap: int = GAP_DAYS) -> DataFrame:
    """One row per customer and period: customer_code, first_date, last_date, invoices, units.

    A customer has at most one row per day, so even the largest one is a small group.
    """
    order = Window.partitionBy("customer_code").orderBy("invoice_date")
    starts = F.coalesce(F.date_diff("invoice_date", F.lag("invoice_date").over(order)) >= gap, F.lit(True))
    days = _per_day(_log(spark, state).read()).withColumn("starts", starts.cast("int"))
    periods = days.withColumn("period", F.sum("starts").over(order)).groupBy("customer_code", "period")
    found = periods.agg(F.min("invoice_date").alias("first_date"), F.max("invoice_date").alias("last_date"), F.sum("invoices").alias("invoices"), F.sum("units").alias("units"))
    return found.drop("period")
