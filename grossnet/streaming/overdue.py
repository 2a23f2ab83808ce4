"""Alerts on monthly sales that no invoice covers in time, from both feeds as one stream.

A sale is a month's units of one product to one customer. It is due some days after the
month's end, and overdue once the latest invoice date of all has passed that day and no
invoice covers it. Every micro-batch logs, per sale, the units and whether
an invoice covers it. Both only add up, so order and lateness don't matter. Then the alerts are
worked out anew for the months that the batch touches and for those that have become due
since, so an alert is raised as soon as it can be, and a late invoice withdraws it.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from grossnet.functions.fiscal import month_start
from grossnet.operators.restatements import SALE_KEY
from grossnet.sources.model import SCHEMAS
from grossnet.streaming.month_log import MonthLog, replace_months
from grossnet.streaming.state import state_on_disk

SALE = ["month", "customer_code", "product_code"]
FIRST_MONTH = date(2020, 9, 1)
GRACE_DAYS = 7


def due_date(month: Column | str, grace: int) -> Column:
    """The last day on which an invoice still covers a month's sale."""
    return F.date_add(F.last_day(month), grace)


def _sale_events(sales: DataFrame) -> DataFrame:
    return sales.select(
        month_start("date").alias("month"),
        "customer_code",
        "product_code",
        F.coalesce("sold_quantity", F.lit(0)).alias("units"),
        F.lit(False).alias("covered"),
        F.lit(None).cast("date").alias("invoice_date"),
    )


def _invoice_events(invoices: DataFrame, grace: int) -> DataFrame:
    """A row per line and month that it covers; lines that cover nothing, and invoices without lines, only tell their date."""
    lines = invoices.select("invoice_date", "customer_code", F.explode_outer("lines").alias("line"))
    months = F.sequence(month_start(F.date_sub("invoice_date", grace)), month_start("invoice_date"), F.expr("INTERVAL 1 MONTH"))
    return lines.select(
        F.explode(months).alias("month"),
        "customer_code",
        F.when(F.col("line.quantity") > 0, F.col("line.product_code")).alias("product_code"),
        F.lit(0).cast("long").alias("units"),
        F.lit(True).alias("covered"),
        "invoice_date",
    )


def _combined(events: DataFrame) -> DataFrame:
    return events.groupBy(*SALE).agg(F.sum("units").alias("units"), F.max("covered").alias("covered"))


def _latest_before(spark: SparkSession, state: str, batch_id: int) -> date | None:
    """The latest invoice date of all batches before this one; each batch hands it on."""
    if batch_id == 0:
        return None
    return spark.read.schema("latest date").parquet(f"{state}/latest/{batch_id - 1}").first().latest


def _due_between(before: date | None, latest: date | None, first_month: date, grace: int) -> list[date]:
    """Months whose due date has passed by ``latest`` but not by ``before``."""
    months, month = [], first_month
    while latest and month < latest:
        following = (month + timedelta(days=32)).replace(day=1)
        due = following + timedelta(days=grace - 1)
        if due < latest and not (before and due < before):
            months.append(month)
        month = following
    return months


def run_overdue_alerts(
    spark: SparkSession,
    sales_feed: str,
    invoice_feed: str,
    state: str,
    first_month: date = FIRST_MONTH,
    grace: int = GRACE_DAYS,
    files_per_batch: int | None = None,
) -> None:
    """Bring the alerts under ``state`` up to date with all sales and invoices in the feeds, and stop.

    A later run goes on after the last finished batch. Copies of a sale count once, whenever they come: the keys seen
    are kept in state on disk. Copies of an invoice change nothing.
    """
    log = MonthLog(spark, f"{state}/log", "customer_code long, product_code string, units long, covered boolean", _combined)

    def write(batch: DataFrame, batch_id: int) -> None:
        seen = Observation()
        events = batch.observe(seen, F.max("invoice_date").alias("latest"))
        touched = log.add(_combined(events.where(F.col("month") >= F.lit(first_month))), batch_id)
        before = _latest_before(spark, state, batch_id)
        latest = max(filter(None, (before, seen.get["latest"])), default=None)
        spark.createDataFrame([(latest,)], "latest date").write.mode("overwrite").parquet(f"{state}/latest/{batch_id}")
        passed = _due_between(None, latest, first_month, grace)
        months = sorted({m for m in touched if m in passed} | set(_due_between(before, latest, first_month, grace)))
        if months:
            due = due_date("month", grace)
            overdue = _combined(log.read(months)).where("units > 0 AND NOT covered")
            replace_months(overdue.select("customer_code", "product_code", "units", due.alias("due_date"), "month"), f"{state}/alerts", months)

    def stream(name: str, feed: str) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[name])
        return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(feed)

    with state_on_disk(spark):
        sales = stream("fact_sales_monthly", sales_feed).where(F.col("date") >= F.lit(first_month)).dropDuplicates(SALE_KEY)
        events = _sale_events(sales).unionByName(_invoice_events(stream("fact_invoices", invoice_feed), grace))
        writer = events.writeStream.foreachBatch(write).option("checkpointLocation", f"{state}/checkpoint")
        writer.trigger(availableNow=True).start().awaitTermination()


def read_overdue_alerts(spark: SparkSession, state: str) -> DataFrame:
    """The alerts that stand: month, customer_code, product_code, units and due_date of each overdue sale."""
    columns = "customer_code long, product_code string, units long, due_date date, month date"
    try:
        alerts = spark.read.schema(columns).parquet(f"{state}/alerts")
    except AnalysisException:
        alerts = spark.createDataFrame([], columns)
    return alerts.select(*SALE, "units", "due_date")
