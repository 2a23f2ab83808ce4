"""The stored net-sales table: written by fiscal year, resumable, refreshed incrementally.

The table is Parquet partitioned by ``fiscal_year``. Each job replaces only the
year partitions it computes (dynamic partition overwrite), and after a job
commits, its years are recorded in ``<table>/_progress``. A rerun skips the
recorded years and rewrites the others whole, so a stop at any point leaves no
duplicated rows and finished years are never recomputed. Spark ignores the
``_progress`` folder when reading the table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grossnet.functions.cells import cell_column, in_cells
from grossnet.functions.fiscal import fiscal_year
from grossnet.operators.restatements import SALE_KEY, UPSERT, versions_by_winners, winning_changes
from grossnet.operators.waterfall import NET_SALES_COLUMNS, net_sales
from grossnet.sources.model import SalesModel

PROGRESS = "_progress"


def _progress_path(table: str) -> str:
    return f"{table.rstrip('/')}/{PROGRESS}"


def finished_years(spark: SparkSession, table: str) -> set[int]:
    """Fiscal years already recorded as written in ``table``."""
    try:
        rows = spark.read.parquet(_progress_path(table)).select("fiscal_year").distinct().collect()
    except AnalysisException:
        return set()
    return {r.fiscal_year for r in rows}


def _record(spark: SparkSession, table: str, years: Iterable[int]) -> None:
    rows = [(int(y),) for y in years]
    if rows:
        spark.createDataFrame(rows, "fiscal_year int").write.mode("append").parquet(
            _progress_path(table)
        )


def _write_years(frame: DataFrame, table: str) -> set[int]:
    """Replace the year partitions present in ``frame``; return the years written."""
    obs = Observation("net_sales_years")
    (
        frame.observe(obs, F.collect_set("fiscal_year").alias("years"))
        # Equal names, prices and rates lie together, which makes the files smaller.
        .sortWithinPartitions("fiscal_year", "product_code", "customer_code")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy("fiscal_year")
        .parquet(table)
    )
    return set(obs.get["years"] or [])


def sales_years(sales: DataFrame) -> list[int]:
    """The distinct non-null stored fiscal years of ``sales`` (a handful of values)."""
    rows = sales.select("fiscal_year").where(F.col("fiscal_year").isNotNull()).distinct().collect()
    return sorted(r.fiscal_year for r in rows)


def write_net_sales(
    spark: SparkSession, m: SalesModel, table: str, years_per_job: int | None = None, once: bool = False
) -> list[int]:
    """Write the waterfall of ``m`` to ``table``, resuming after a stop; return the years written now.

    ``years_per_job`` bounds how many years one Spark job computes: smaller
    batches lose less work to a stop, larger ones scan the post-invoice
    deductions fewer times. By default all unfinished years run in one job.
    To resume, call it again with the same ``table``. With ``once``, repeated sales count once.
    """
    done = finished_years(spark, table)
    todo = [y for y in sales_years(m.sales) if y not in done]
    step = years_per_job or max(len(todo), 1)
    written: list[int] = []
    for i in range(0, len(todo), step):
        batch = todo[i : i + step]
        sales = m.sales.where(F.col("fiscal_year").isin(batch))
        counted = sales
        if once:
            placed = in_cells(sales)
            counted = placed.dropDuplicates([cell_column(placed), *SALE_KEY, "fiscal_year"])
        _write_years(net_sales(m.with_sales(counted), batch, days=sales), table)
        _record(spark, table, batch)
        written.extend(batch)
    return written


def read_net_sales(spark: SparkSession, table: str) -> DataFrame:
    """Read the stored table back in the column order of the waterfall view."""
    return spark.read.parquet(table).select(*NET_SALES_COLUMNS)


def touched_years(sales: DataFrame, winners: DataFrame) -> list[int]:
    """Stored years of sales that winning changes replace or delete, and years of upserted rows.

    Sales are only looked up for years without an upserted row, which are few or none.
    """
    upserted = winners.where(F.col("op_norm") == UPSERT).select(fiscal_year("date").alias("fiscal_year"))
    years = sales_years(upserted)
    others = [y for y in sales_years(sales) if y not in years]
    if others:
        unsure = sales.where(F.col("fiscal_year").isin(others))
        years += sales_years(unsure.join(winners.select(*SALE_KEY), SALE_KEY, "left_semi"))
    return sorted(years)


def refresh_net_sales(
    spark: SparkSession, m: SalesModel, changes: DataFrame, table: str
) -> list[int]:
    """Bring ``table`` (the waterfall of ``m.sales``) up to date with ``changes``.

    Only the fiscal years whose rows the winning changes replace, delete or
    insert are recomputed, from the corrected sales, and their partitions are
    replaced; other years' stored files are not touched. A touched year left
    with no rows gets an empty partition. Returns the touched years.
    """
    winners = winning_changes(changes)
    years = touched_years(m.sales, winners)
    if not years:
        return years
    # Every replaced or deleted sale is stored under one of these years, so the
    # filter reaches the scan and other years are neither read nor merged.
    in_years = m.sales.where(F.col("fiscal_year").isin(years))
    corrected = m.with_sales(versions_by_winners(in_years, winners).where("restated"))
    days = in_years.select("date").union(winners.select("date"))
    written = _write_years(net_sales(corrected, years, days), table)
    emptied = [y for y in years if y not in written]
    if emptied:
        schema = spark.read.parquet(table).drop("fiscal_year").schema
        empty = spark.createDataFrame([], T.StructType(schema.fields))
        for y in emptied:
            empty.write.mode("overwrite").parquet(f"{table.rstrip('/')}/fiscal_year={y}")
    _record(spark, table, years)
    return years
