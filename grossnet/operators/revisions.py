"""How each month's net sales changed after its end, as corrections arrived."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grossnet.functions.cells import cell_column, in_cells
from grossnet.functions.fiscal import fiscal_year, month_start
from grossnet.functions.measures import TOTAL, total
from grossnet.operators.restatements import SALE_KEY, UPSERT, winning_changes
from grossnet.operators.waterfall import waterfall
from grossnet.sources.model import SalesModel

ALWAYS = dt.date(1000, 1, 1)


def next_month(day: Column) -> Column:
    """First day of the month after that of ``day``."""
    return F.add_months(month_start(day), 1)


def utc_date(instant: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86_400).cast("int"))


def dated_versions(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every sale, with the month starts ``known_from`` and ``known_to`` between which reports show it.

    The version as first delivered is known from the year 1000, and the latest has no ``known_to``. A deleted sale has no
    version until a later change brings it back. Of several changes within a month only the last one shows.
    """
    known = winning_changes(changes.withColumn("known_from", next_month(utc_date(F.col("changed_at")))), "known_from")
    first = sales.select(
        *SALE_KEY, F.lit(ALWAYS).alias("known_from"), F.lit(UPSERT).alias("op_norm"), "sold_quantity", "fiscal_year"
    )
    later = known.select(*SALE_KEY, "known_from", "op_norm", "sold_quantity", fiscal_year("date").alias("fiscal_year"))
    both = in_cells(first.unionByName(later))
    key = [cell_column(both), *SALE_KEY]
    order = Window.partitionBy(*key).orderBy("known_from")
    versions = both.dropDuplicates([*key, "known_from"]).withColumn("known_to", F.lead("known_from").over(order))
    return versions.where(F.col("op_norm") == UPSERT).drop("op_norm")


def net_sales_revision_history(m: SalesModel, changes: DataFrame) -> DataFrame:
    """Net sales of each sales month as reported at its end, and at every later month start that changed it.

    Columns: month, report_date, net_sales, change (against the month's previous row). A report shows the changes made
    before its date, in UTC. Repeated rows of all tables count once.

    Each version of a sale goes through the waterfall once. It adds its net sales when it becomes known and takes them
    off when the next one replaces it, so the sales are never repeated for every report date.
    """
    w = waterfall(m.without_repeats().with_sales(dated_versions(m.sales, changes)))
    steps = F.array(
        F.struct(F.col("known_from").alias("report_date"), F.col("net_sales").alias("step")),
        F.struct(F.col("known_to").alias("report_date"), (-F.col("net_sales")).alias("step")),
    )
    moved = w.select("date", F.explode(steps).alias("s")).select("date", "s.*").where("report_date IS NOT NULL")
    # Months whose sales all drop out of the waterfall have a row too. The calendar bounds these dates.
    dates = m.sales.select("date").union(winning_changes(changes).select("date")).distinct()
    moved = moved.unionByName(dates.select("date", F.lit(ALWAYS).alias("report_date"), F.lit(0).cast("decimal(18,2)").alias("step")))
    month_end = next_month(F.col("date"))
    sums = moved.groupBy(month_start("date").alias("month"), F.greatest("report_date", month_end).alias("report_date")).agg(
        F.coalesce(total(F.col("step")), F.lit(0).cast(TOTAL)).alias("step")
    )
    so_far = Window.partitionBy("month").orderBy("report_date")
    is_first = F.col("report_date") == next_month(F.col("month"))
    return sums.where(is_first | (F.col("step") != 0)).select(
        "month", "report_date", F.sum("step").over(so_far).cast(TOTAL).alias("net_sales"), F.when(~is_first, F.col("step")).alias("change")
    )
