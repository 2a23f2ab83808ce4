"""Structured Streaming over the sales corrections feed.

The feed is a folder of Parquet files read with ``readStream``. Every job keeps
its progress in a checkpoint folder, so a restart resumes after the last
committed micro-batch. Batch outputs are written to folders named by batch id
with overwrite, so a batch replayed after a failure replaces its own output
instead of adding to it: each change is applied exactly once.

Winners need no streaming state: the winning change of a sale key is a
maximum over (changed_at, change_id), which is associative and idempotent.
Each micro-batch reduces its changes to per-key winners and adds them to a
log by month; the current winner of a key is the maximum over the log, whose old
batches are folded into one row per key. Changes of any
lateness are therefore accepted and no watermark is needed.
"""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.functions.fiscal import month_start
from grossnet.operators.restatements import (
    SALE_KEY,
    invalid_changes,
    merge_winners,
    op_norm,
    winning_changes,
)
from grossnet.sources.model import SCHEMAS
from grossnet.streaming.month_log import MonthLog, replace_months
from grossnet.streaming.state import state_on_disk

SALES_COLUMNS = SCHEMAS["fact_sales_monthly"].fieldNames()

WINNERS = "winners"
QUARANTINE = "quarantine"
CHECKPOINT = "checkpoint"
UNITS_READY = "units_ready"


def read_feed(
    spark: SparkSession, feed: str, files_per_batch: int | None = None
) -> DataFrame:
    """The corrections files in folder ``feed`` (or a glob of files and folders) as a stream."""
    reader = spark.readStream.schema(SCHEMAS["sales_restatements"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(feed)


def _latest(log: DataFrame) -> DataFrame:
    best = F.max(F.struct("changed_at", "change_id", "op_norm", "sold_quantity")).alias("w")
    return log.groupBy(*SALE_KEY, "month").agg(best).select(
        *SALE_KEY, "w.op_norm", "w.sold_quantity", "w.change_id", "w.changed_at", "month"
    )


def _winner_log(spark: SparkSession, state: str) -> MonthLog:
    schema = "date date, customer_code long, product_code string, op_norm string, sold_quantity long, change_id long, changed_at timestamp"
    return MonthLog(spark, f"{state}/{WINNERS}", schema, _latest)


def current_winners(spark: SparkSession, state: str, months: list[date] | None = None) -> DataFrame | None:
    """The winning change per sale key over every batch logged under ``state``, in some months if given."""
    try:
        log = _winner_log(spark, state).read(months)
    except AnalysisException:
        return None
    return _latest(log).drop("month")


def corrected_sales(spark: SparkSession, sales: DataFrame, state: str, months: list[date] | None = None) -> DataFrame:
    """Monthly sales corrected by every change the stream has applied so far; ``months`` limits what is read, if all sales lie in them."""
    winners = current_winners(spark, state, months)
    if winners is None:
        return sales.dropDuplicates(SALE_KEY).select(*SALES_COLUMNS)
    return merge_winners(sales, winners)


def _log_batch(state: str):
    def write(batch: DataFrame, batch_id: int) -> list[date]:
        winners = winning_changes(batch).withColumn("month", month_start("date"))
        months = _winner_log(batch.sparkSession, state).add(winners, batch_id)
        invalid_changes(batch).write.mode("overwrite").parquet(
            f"{state}/{QUARANTINE}/batch_id={batch_id}"
        )
        return months

    return write


def run_restatement_stream(
    spark: SparkSession,
    feed: str,
    state: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Apply the feed under ``feed`` to the winner log under ``state``.

    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps running and the caller owns the returned query.
    """
    writer = (
        read_feed(spark, feed, files_per_batch)
        .writeStream.foreachBatch(_log_batch(state))
        .option("checkpointLocation", f"{state}/{CHECKPOINT}")
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def quarantined_changes(spark: SparkSession, state: str) -> DataFrame:
    """Invalid changes seen by the stream, one row per change id, with the reason."""
    return spark.read.parquet(f"{state}/{QUARANTINE}").drop("batch_id").dropDuplicates(["change_id"])


# Weekly volume of the feed, kept by a stateful streaming aggregation.

_DAY_SECONDS = 86_400


def week_start(ts: str = "changed_at"):
    """Monday 00:00 UTC of the 7-day week containing ``ts``, independent of the session time zone."""
    day = F.floor(F.unix_seconds(F.col(ts)) / _DAY_SECONDS)
    monday = day - F.pmod(day + 3, F.lit(7))
    return F.timestamp_seconds(monday * _DAY_SECONDS)


def lag_days(date: str = "date", ts: str = "changed_at"):
    """Whole days from the first day of the month of ``date`` (00:00 UTC) to ``ts``, rounded down."""
    start = F.unix_date(month_start(date)).cast("long") * _DAY_SECONDS
    return F.floor((F.unix_seconds(F.col(ts)) - start) / _DAY_SECONDS).cast("int")


def weekly_volume(changes: DataFrame) -> DataFrame:
    """Changes, upserts, deletes, invalid changes and the longest lateness per week.

    Works on a batch or a streaming frame. On a stream the de-duplication by
    ``change_id`` keeps every id in the state store (no watermark, since no
    change may be dropped for lateness), so the store should be one on disk.
    """
    op = op_norm("op")
    upsert = (op == "U") & F.col("sold_quantity").isNotNull()
    delete = op == "D"
    return (
        changes.dropDuplicates(["change_id"])
        .withColumn("week", week_start())
        .groupBy("week")
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.count(F.when(upsert, 1)).alias("upserts"),
            F.count(F.when(delete, 1)).alias("deletes"),
            F.count(F.when(~(upsert | delete) | op.isNull(), 1)).alias("invalid"),
            F.max(lag_days()).alias("max_lag_days"),
        )
    )


def run_weekly_volume_stream(
    spark: SparkSession,
    feed: str,
    state: str,
    files_per_batch: int | None = None,
) -> None:
    """Maintain ``<state>/weekly`` from the feed; late changes update their week's row.

    The ids seen so far are kept in RocksDB on disk, not in executor memory.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state}/weekly")

    with state_on_disk(spark):
        query = (
            weekly_volume(read_feed(spark, feed, files_per_batch))
            .writeStream.outputMode("complete")
            .foreachBatch(write)
            .option("checkpointLocation", f"{state}/{CHECKPOINT}")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def read_weekly_volume(spark: SparkSession, state: str) -> DataFrame:
    return spark.read.parquet(f"{state}/weekly")


# Units per market and month, kept current as corrections arrive.


def units_by_market_month(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Units per market and month of corrected sales joined to the customer master."""
    return (
        sales.join(customers.select("customer_code", "market"), "customer_code")
        .withColumn("month", month_start("date"))
        .groupBy("market", "month")
        .agg(F.sum("sold_quantity").cast("long").alias("sold_quantity"))
    )


def in_months(months: list[date]) -> Column:
    """``date`` is in one of the months, given by their first days, as ranges that reach the Parquet scan."""
    day = F.col("date")
    return reduce(or_, [(day >= F.lit(m)) & (day < F.add_months(F.lit(m), 1)) for m in months])


def run_corrected_units_stream(
    spark: SparkSession,
    sales: DataFrame,
    customers: DataFrame,
    feed: str,
    state: str,
    files_per_batch: int | None = None,
) -> None:
    """Keep ``<state>/units`` (partitioned by month) current with the feed.

    The first run writes the table from the uncorrected sales and then a
    marker; without the marker a later run writes it again, so a stop while it
    was written leaves no gap. Each micro-batch logs its winners and recomputes
    only the months its changes touch, from the sales and the winners of these
    months. A month left without sales is emptied.
    """
    units = f"{state}/units"
    try:
        spark.read.parquet(f"{state}/{UNITS_READY}")
    except AnalysisException:
        units_by_market_month(sales.dropDuplicates(SALE_KEY), customers).write.mode(
            "overwrite"
        ).partitionBy("month").parquet(units)
        spark.range(1).write.mode("overwrite").parquet(f"{state}/{UNITS_READY}")

    log = _log_batch(state)

    def write(batch: DataFrame, batch_id: int) -> None:
        months = log(batch, batch_id)
        if not months:
            return
        touched = corrected_sales(spark, sales.where(in_months(months)), state, months)
        replace_months(units_by_market_month(touched, customers), units, months)

    query = (
        read_feed(spark, feed, files_per_batch)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{state}/{CHECKPOINT}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_corrected_units(spark: SparkSession, state: str) -> DataFrame:
    return spark.read.parquet(f"{state}/units").select(
        "market", F.col("month").cast("date").alias("month"), "sold_quantity"
    )
