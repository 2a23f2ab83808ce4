"""Approximate aggregates: distinct customers, quantity quantiles and heavy-hitter products.

Sketches are built per task and merged, so the cost is one pass and a shuffle
of small sketches, however skewed the groups are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grossnet.functions.fiscal import fiscal_year
from grossnet.sources.model import SalesModel

# Theta sketch size (log2 of nominal entries). 2^14 entries keep a relative
# standard error under 0.8 %, and a group with fewer distinct values than that
# is counted exactly because the sketch still holds every hash.
THETA_LG_ENTRIES = 14

# Rank accuracy of the quantile summary: the rank error is at most N / accuracy.
QUANTILE_ACCURACY = 10_000


def _joined(m: SalesModel) -> DataFrame:
    return m.sales.join(m.customers.select("customer_code", "market"), "customer_code")


def approx_distinct_customers_by_market(m: SalesModel) -> DataFrame:
    """Estimated number of distinct buying customer codes per market and derived fiscal year."""
    return (
        _joined(m)
        .withColumn("fiscal_year", fiscal_year("date"))
        .groupBy("market", "fiscal_year")
        .agg(
            F.theta_sketch_estimate(F.theta_sketch_agg("customer_code", THETA_LG_ENTRIES))
            .cast("long")
            .alias("customers")
        )
    )


def approx_quantity_quantiles_by_market(m: SalesModel) -> DataFrame:
    """Exact row count and estimated median and 90th percentile of units per sale, per market."""
    rows = _joined(m).where(F.col("sold_quantity").isNotNull())
    q = F.percentile_approx("sold_quantity", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        rows.groupBy("market")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("__q"))
        .select(
            "market",
            "rows",
            F.col("__q")[0].cast("long").alias("p50"),
            F.col("__q")[1].cast("long").alias("p90"),
        )
    )


def approx_top_products_by_units(m: SalesModel, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of a derived fiscal year's units.

    Units per (year, product) are summed map-side and compared with the
    year's total, which comes from a second aggregate over the partial sums
    (one row per year). The result is exact, which is within any error bound
    an approximate list would be allowed; the shuffle carries one partial sum
    per product and task, never the raw rows.
    """
    units = (
        m.sales.where(F.col("sold_quantity").isNotNull())
        .withColumn("fiscal_year", fiscal_year("date"))
        .groupBy("fiscal_year", "product_code")
        .agg(F.sum("sold_quantity").alias("est_units"))
    )
    totals = units.groupBy(F.col("fiscal_year").alias("__year")).agg(
        F.sum("est_units").alias("__total")
    )
    joined = units.join(totals, units["fiscal_year"] == totals["__year"])
    return joined.where(
        F.col("est_units").cast("decimal(38,6)")
        >= F.col("__total").cast("decimal(38,6)") * F.lit(share).cast("decimal(10,6)")
    ).select("fiscal_year", "product_code", F.col("est_units").cast("long").alias("est_units"))
