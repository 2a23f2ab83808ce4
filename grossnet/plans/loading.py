"""Load job: read the six model tables, drop exact repeats, quarantine bad rows.

A row is bad when a key column or a measure is null, or when another distinct
row has the same key. Clean rows go to ``<out>/clean/<table>``; bad rows go
to ``<out>/quarantine/<table>`` with a ``reason``. Counts are gathered with
``Observation`` metrics while each table is written, so reporting them costs
no extra pass over the data. Each table is shuffled once, on its key columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grossnet.plans.storage import shared_root
from grossnet.sources.model import KEYS, MEASURES, MODEL_TABLES, read_table, table_path

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("duplicates_dropped", T.LongType()),
        T.StructField("rows_quarantined", T.LongType()),
        T.StructField("rows_written", T.LongType()),
    ]
)


def _any_null(columns: tuple[str, ...]) -> Column:
    if not columns:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def annotate(df: DataFrame, name: str) -> DataFrame:
    """Distinct rows of table ``name`` with ``__copies`` and a quarantine ``reason`` (null if clean)."""
    keys, measures = KEYS[name], MEASURES[name]
    # One shuffle on the key columns serves both the grouping of exact repeats
    # (the keys are a subset of all columns) and the window over each key. A
    # key holds one sale, price or rate and its copies, so no partition skews.
    by_key = df.repartition(*keys)
    distinct = by_key.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    versions = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    reason = (
        F.when(_any_null(keys), F.lit("null_key"))
        .when(_any_null(measures), F.lit("null_measure"))
        .when(versions > 1, F.lit("conflicting_key"))
    )
    return distinct.withColumn("reason", reason)


def clean_table(
    spark: SparkSession, df: DataFrame, name: str, out: str
) -> tuple[str, int, int, int, int]:
    """Write the clean and quarantined rows of one table; return its report row."""
    # Both writes read the annotated rows from the shared checkpoint folder
    # instead of repeating the shuffles; a lost executor takes none of them along.
    shared_root(spark)
    annotated = annotate(df, name).checkpoint()
    columns = df.columns
    clean_obs, bad_obs = Observation(f"{name}_clean"), Observation(f"{name}_quarantine")
    metrics = [F.count(F.lit(1)).alias("rows"), F.sum("__copies").alias("copies")]
    (
        annotated.where(F.col("reason").isNull())
        .observe(clean_obs, *metrics)
        .select(*columns)
        .write.mode("overwrite")
        .parquet(f"{out}/clean/{name}")
    )
    (
        annotated.where(F.col("reason").isNotNull())
        .observe(bad_obs, *metrics)
        .select(*columns, "reason")
        .write.mode("overwrite")
        .parquet(f"{out}/quarantine/{name}")
    )
    clean, bad = clean_obs.get, bad_obs.get
    written, quarantined = int(clean["rows"]), int(bad["rows"])
    read = int(clean["copies"] or 0) + int(bad["copies"] or 0)
    return name, read, read - written - quarantined, quarantined, written


def load_sales_model(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Clean the six tables stored under ``base`` into ``out``; one report row per table."""
    rows = [
        clean_table(spark, read_table(spark, table_path(base, n), n), n, out)
        for n in MODEL_TABLES
    ]
    return spark.createDataFrame(rows, REPORT_SCHEMA)
