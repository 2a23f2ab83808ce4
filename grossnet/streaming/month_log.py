"""What the batches of a stream have added so far, by month.

Every batch writes a folder of its own, so a batch that is replayed after a stop
replaces what it wrote. Now and then all folders up to a batch are folded into one,
with the rows combined as the caller says. Readers take the last finished fold and
the batches after it, and of these only the months they ask for, so what they read does not
grow with the number of batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

#: Batches between two folds.
EVERY = 20


class MonthLog:
    """A log under ``path`` of rows with a ``month`` and the columns ``schema``; ``combine`` makes many rows few without changing what they say."""

    def __init__(self, spark: SparkSession, path: str, schema: str, combine: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.schema, self.combine = spark, path, schema, combine

    def _last_fold(self, below: int | None) -> int:
        """The last batch that a finished fold holds, -1 if there is none."""
        try:
            marks = self.spark.read.schema("upto long").parquet(f"{self.path}/marks/*")
        except AnalysisException:
            return -1
        last = marks.where(F.col("upto") < below if below is not None else F.lit(True)).agg(F.max("upto")).first()[0]
        return -1 if last is None else last

    def read(self, months: Iterable[date] | None = None, below: int | None = None) -> DataFrame:
        """All rows logged, in some months if given; those of folds from batch ``below`` on are taken from the batches."""
        fold, parts = self._last_fold(below), []
        for kind, wanted in (("folded", F.col("batch_id") == fold), ("batches", F.col("batch_id") > fold)):
            if kind == "batches" or fold >= 0:
                rows = self.spark.read.schema(f"{self.schema}, batch_id long, month date").parquet(f"{self.path}/{kind}")
                rows = rows.where(wanted)
                parts.append(rows if months is None else rows.where(F.col("month").isin(list(months))))
        return (parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])).drop("batch_id")

    def add(self, rows: DataFrame, batch_id: int) -> list[date]:
        """Log the rows of a batch; returns their months."""
        seen = Observation()
        rows = rows.observe(seen, F.collect_set("month").alias("months"))
        rows.write.mode("overwrite").partitionBy("month").parquet(f"{self.path}/batches/batch_id={batch_id}")
        if batch_id % EVERY == EVERY - 1:
            self.combine(self.read(below=batch_id)).write.mode("overwrite").partitionBy("month").parquet(f"{self.path}/folded/batch_id={batch_id}")
            # A fold counts once its mark is there, so a stop while it is written does no harm.
            mark = self.spark.range(1).select(F.lit(batch_id).cast("long").alias("upto"))
            mark.write.mode("overwrite").parquet(f"{self.path}/marks/{batch_id}")
        return seen.get["months"] or []


def replace_months(rows: DataFrame, table: str, months: Iterable[date]) -> None:
    """Write ``rows``, which all lie in ``months``, over what ``table`` holds of these months; one without rows is emptied."""
    seen = Observation()
    writer = rows.observe(seen, F.collect_set("month").alias("months")).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(table)
    empty = rows.sparkSession.createDataFrame([], rows.drop("month").schema)
    for month in set(months) - set(seen.get["months"] or []):
        empty.write.mode("overwrite").parquet(f"{table}/month={month}")
