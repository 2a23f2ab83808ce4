"""Finance report pack: the standard reports of one fiscal year, written to one folder.

The year's waterfall is computed once and written to ``<out>/_waterfall``;
every report then reads that table instead of repeating the large join of the
two fact tables. Each report is written as Parquet to ``<out>/<report>``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from grossnet.operators import rankings, statements
from grossnet.operators.waterfall import waterfall
from grossnet.sources.model import SalesModel


def pack_reports(year: int, n: int) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """The reports of the pack, each a function of the year's stored waterfall."""
    return {
        "top_markets": lambda w: rankings.top_markets(w, year, n),
        "top_markets_per_region": lambda w: rankings.top_markets_per_region(w, year),
        "top_customers_every_market": lambda w: rankings.top_customers_every_market(w, year, n),
        "top_products_every_market": lambda w: rankings.top_products_every_market(w, year, n),
        "customer_region_share": lambda w: rankings.customer_region_share(w, year),
        "top_products_per_division": lambda w: rankings.top_products_per_division(w, year),
        "market_share_of_region": rankings.market_share_of_region,
        "pnl_by_market_year": statements.pnl_by_market_year,
        "pnl_by_division_year": statements.pnl_by_division_year,
        "gross_to_net_by_year": statements.gross_to_net_by_year,
        "quarterly_net_sales_by_region": statements.quarterly_net_sales_by_region,
        "ytd_net_sales_by_market": statements.ytd_net_sales_by_market,
    }


def finance_report_pack(
    spark: SparkSession, m: SalesModel, year: int, out: str, n: int = 5
) -> DataFrame:
    """Write the pack for fiscal ``year`` under ``out``; return one row per report with its row count."""
    staged = f"{out}/_waterfall"
    waterfall(m, year).write.mode("overwrite").parquet(staged)
    w = spark.read.parquet(staged)
    index = []
    for name, report in pack_reports(year, n).items():
        obs = Observation(name)
        path = f"{out}/{name}"
        report(w).observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
            path
        )
        index.append((name, path, int(obs.get["rows"])))
    return spark.createDataFrame(index, "report string, path string, rows long")
