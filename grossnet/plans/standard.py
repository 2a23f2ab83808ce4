"""Standard runs: every report over the tables stored under one folder.

Each function takes a session and the folder holding ``<table>.parquet`` and
returns the report as a lazy DataFrame, using the standard parameters of the
finance team's reports: fiscal year 2021, the India market, key account
70100001, and top-5 lists. Jobs that write tables put them in a fresh folder
under the session's checkpoint directory and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.functions.fiscal import last_complete_year
from grossnet.operators import (
    activity,
    approximate,
    forecast,
    growth,
    impact,
    invoices,
    missed,
    price_effect,
    purchases,
    quality,
    rankings,
    rates,
    reports,
    restatements,
    revisions,
    segments,
    statements,
    trends,
    waterfall,
)
from grossnet.plans import (
    budget,
    corrections,
    loading,
    month_close,
    net_sales_table,
    report_pack,
    sql_views,
    stamping,
)
from grossnet.plans.storage import fresh_folder, shared_root
from grossnet.sources.model import load_model, load_restatements, load_table
from grossnet.streaming import buying_periods, overdue
from grossnet.streaming import invoices as invoice_stream
from grossnet.streaming import restatements as streams

FISCAL_YEAR = 2021
MARKET = "India"
CUSTOMER_CODE = 70100001
CUSTOMER_CODES = "70100001,70100002"
NAME_PATTERN = "%mart%"
MARKET_FILTER = "india"
TOP_N = 5

#: Session setting with the folder of the stored net-sales table.
NET_SALES_TABLE = "spark.grossnet.netSalesTable"


def _w(spark: SparkSession, base: str, year: int | None = None) -> DataFrame:
    return waterfall.waterfall(load_model(spark, base), year)


SAMPLE_REPORT_CALLS = """
SELECT 'get_monthly_gross_sales_for_customer' AS report, date_format(date, 'yyyy-MM-dd') AS item,
       CAST(total_gross_price AS DECIMAL(28,2)) AS value
FROM get_monthly_gross_sales_for_customer('70100001')
UNION ALL
SELECT 'get_market_badge', badge, CAST(total_qty AS DECIMAL(28,2)) FROM get_market_badge('India', 2021)
UNION ALL
SELECT 'get_top_n_market', market, CAST(net_sales_mln AS DECIMAL(28,2)) FROM get_top_n_market(2021, 5)
UNION ALL
SELECT 'get_top_n_customer_by_sales', customer, CAST(net_sales_mln AS DECIMAL(28,2))
FROM get_top_n_customer_by_sales('India', 2021, 5)
UNION ALL
SELECT 'get_top_n_product_by_sales', product, CAST(net_sales_mln AS DECIMAL(28,2))
FROM get_top_n_product_by_sales('India', 2021, 3)
"""


# Lookups and raw-sales reports


def find_customers(spark: SparkSession, base: str) -> DataFrame:
    return reports.find_customers(load_model(spark, base), NAME_PATTERN, MARKET_FILTER)


def customer_sales(spark: SparkSession, base: str) -> DataFrame:
    return reports.customer_sales(load_model(spark, base), CUSTOMER_CODE)


def fiscal_year_of_dates(spark: SparkSession, base: str) -> DataFrame:
    return reports.fiscal_year_of_dates(load_model(spark, base))


def product_sales_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.product_sales_report(load_model(spark, base), CUSTOMER_CODE, FISCAL_YEAR)


def monthly_gross_sales(spark: SparkSession, base: str) -> DataFrame:
    return reports.monthly_gross_sales(load_model(spark, base), CUSTOMER_CODES)


def pre_invoice_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.pre_invoice_report(load_model(spark, base), FISCAL_YEAR)


def market_badge(spark: SparkSession, base: str) -> DataFrame:
    return reports.market_badge(load_model(spark, base), MARKET, FISCAL_YEAR)


def market_badges_all_years(spark: SparkSession, base: str) -> DataFrame:
    return reports.market_badges_all_years(load_model(spark, base))


# Waterfall stages


def pre_invoice_lines(spark: SparkSession, base: str) -> DataFrame:
    return waterfall.pre_invoice_lines(load_model(spark, base))


def unit_net_invoice(spark: SparkSession, base: str) -> DataFrame:
    return waterfall.unit_net_invoice(load_model(spark, base))


def sales_preinv_discount(spark: SparkSession, base: str) -> DataFrame:
    return waterfall.sales_preinv_discount(load_model(spark, base))


def sales_postinv_discount(spark: SparkSession, base: str) -> DataFrame:
    return waterfall.sales_postinv_discount(load_model(spark, base))


# Rankings and shares


def top_markets(spark: SparkSession, base: str) -> DataFrame:
    return rankings.top_markets(_w(spark, base, FISCAL_YEAR), FISCAL_YEAR, TOP_N)


def top_markets_per_region(spark: SparkSession, base: str) -> DataFrame:
    return rankings.top_markets_per_region(_w(spark, base, FISCAL_YEAR), FISCAL_YEAR)


def top_customers(spark: SparkSession, base: str) -> DataFrame:
    return rankings.top_customers(_w(spark, base, FISCAL_YEAR), MARKET, FISCAL_YEAR, TOP_N)


def top_products(spark: SparkSession, base: str) -> DataFrame:
    return rankings.top_products(_w(spark, base, FISCAL_YEAR), MARKET, FISCAL_YEAR, TOP_N)


def customer_region_share(spark: SparkSession, base: str) -> DataFrame:
    return rankings.customer_region_share(_w(spark, base, FISCAL_YEAR), FISCAL_YEAR)


def top_products_per_division(spark: SparkSession, base: str) -> DataFrame:
    return rankings.top_products_per_division(_w(spark, base, FISCAL_YEAR), FISCAL_YEAR)


def top_products_per_division_unique(spark: SparkSession, base: str) -> DataFrame:
    return rankings.top_products_per_division_unique(_w(spark, base, FISCAL_YEAR), FISCAL_YEAR, 3)


def market_rank_by_year(spark: SparkSession, base: str) -> DataFrame:
    return rankings.market_rank_by_year(_w(spark, base))


def top_customers_every_market(spark: SparkSession, base: str) -> DataFrame:
    return rankings.top_customers_every_market(_w(spark, base, FISCAL_YEAR), FISCAL_YEAR, TOP_N)


def top_products_every_market(spark: SparkSession, base: str) -> DataFrame:
    return rankings.top_products_every_market(_w(spark, base, FISCAL_YEAR), FISCAL_YEAR, TOP_N)


def market_share_of_region(spark: SparkSession, base: str) -> DataFrame:
    return rankings.market_share_of_region(_w(spark, base))


def customer_share_of_market(spark: SparkSession, base: str) -> DataFrame:
    return rankings.customer_share_of_market(_w(spark, base, FISCAL_YEAR), FISCAL_YEAR)


def product_share_of_division(spark: SparkSession, base: str) -> DataFrame:
    return rankings.product_share_of_division(_w(spark, base, FISCAL_YEAR), FISCAL_YEAR)


def pareto_customers(spark: SparkSession, base: str) -> DataFrame:
    shared_root(spark)
    return rankings.pareto_customers(_w(spark, base, FISCAL_YEAR), FISCAL_YEAR)


# Growth, statements and time series


def market_yoy_growth(spark: SparkSession, base: str) -> DataFrame:
    return growth.market_yoy_growth(_w(spark, base))


def customer_yoy_growth(spark: SparkSession, base: str) -> DataFrame:
    return growth.customer_yoy_growth(_w(spark, base))


def product_yoy_growth(spark: SparkSession, base: str) -> DataFrame:
    return growth.product_yoy_growth(_w(spark, base))


def region_yoy_growth(spark: SparkSession, base: str) -> DataFrame:
    return growth.region_yoy_growth(_w(spark, base))


def customer_churn_risk(spark: SparkSession, base: str) -> DataFrame:
    m = load_model(spark, base)
    latest = m.sales.select(last_complete_year()).first()[0]
    if latest is None:
        return growth.customer_churn_risk(waterfall.waterfall(m, []), 0)
    years = [latest - 2, latest - 1, latest]
    return growth.customer_churn_risk(waterfall.waterfall(m, years), latest)


def pnl_by_market_year(spark: SparkSession, base: str) -> DataFrame:
    return statements.pnl_by_market_year(_w(spark, base))


def pnl_by_customer_year(spark: SparkSession, base: str) -> DataFrame:
    return statements.pnl_by_customer_year(_w(spark, base))


def pnl_by_division_year(spark: SparkSession, base: str) -> DataFrame:
    return statements.pnl_by_division_year(_w(spark, base))


def pnl_by_segment_year(spark: SparkSession, base: str) -> DataFrame:
    return statements.pnl_by_segment_year(_w(spark, base))


def gross_to_net_by_year(spark: SparkSession, base: str) -> DataFrame:
    return statements.gross_to_net_by_year(_w(spark, base))


def monthly_net_sales_by_market(spark: SparkSession, base: str) -> DataFrame:
    return statements.monthly_net_sales_by_market(_w(spark, base))


def quarterly_net_sales_by_region(spark: SparkSession, base: str) -> DataFrame:
    return statements.quarterly_net_sales_by_region(_w(spark, base))


def ytd_net_sales_by_market(spark: SparkSession, base: str) -> DataFrame:
    return statements.ytd_net_sales_by_market(_w(spark, base))


def rolling_12_month_net_sales_by_market(spark: SparkSession, base: str) -> DataFrame:
    return statements.rolling_12_month_net_sales_by_market(_w(spark, base))


def net_sales_by_channel_platform(spark: SparkSession, base: str) -> DataFrame:
    return statements.net_sales_by_channel_platform(_w(spark, base))


def effective_deduction_by_customer(spark: SparkSession, base: str) -> DataFrame:
    return statements.effective_deduction_by_customer(_w(spark, base))


def net_sales_subtotals(spark: SparkSession, base: str) -> DataFrame:
    return statements.net_sales_subtotals(_w(spark, base))


def market_trend_breaks(spark: SparkSession, base: str) -> DataFrame:
    return trends.market_trend_breaks(_w(spark, base))


# What customers buy


def product_adoption_sequences(spark: SparkSession, base: str) -> DataFrame:
    shared_root(spark)
    return purchases.product_adoption_sequences(load_model(spark, base))


def suggest_products_to_customers(spark: SparkSession, base: str) -> DataFrame:
    """Suggestions for every customer; how often such suggestions are right is stored beside them, as ``accuracy``."""
    out, m = fresh_folder(spark, "suggest_products_to_customers"), load_model(spark, base)
    purchases.suggestion_accuracy(m).write.parquet(f"{out}/accuracy")
    purchases.suggest_products(m).write.parquet(f"{out}/suggestions")
    return spark.read.parquet(f"{out}/suggestions")


# Data quality and rate changes


def dropped_sales(spark: SparkSession, base: str) -> DataFrame:
    shared_root(spark)
    return quality.dropped_sales(load_model(spark, base))


def orphan_post_deductions(spark: SparkSession, base: str) -> DataFrame:
    return quality.orphan_post_deductions(load_model(spark, base))


def price_coverage_gaps(spark: SparkSession, base: str) -> DataFrame:
    return quality.price_coverage_gaps(load_model(spark, base))


def quantity_outliers(spark: SparkSession, base: str) -> DataFrame:
    return quality.quantity_outliers(load_model(spark, base))


def deduction_outliers(spark: SparkSession, base: str) -> DataFrame:
    shared_root(spark)
    return quality.deduction_outliers(load_model(spark, base))


def sales_key_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return quality.sales_key_conflicts(load_model(spark, base))


def fiscal_year_mismatches(spark: SparkSession, base: str) -> DataFrame:
    return quality.fiscal_year_mismatches(load_model(spark, base))


def duplicate_sales_rows(spark: SparkSession, base: str) -> DataFrame:
    return quality.duplicate_sales_rows(load_model(spark, base))


def customer_name_variants(spark: SparkSession, base: str) -> DataFrame:
    return quality.customer_name_variants(load_model(spark, base))


def price_change_by_product(spark: SparkSession, base: str) -> DataFrame:
    return rates.price_change_by_product(load_model(spark, base))


def discount_change_by_customer(spark: SparkSession, base: str) -> DataFrame:
    return rates.discount_change_by_customer(load_model(spark, base))


# Invoices


def net_sales_by_invoice(spark: SparkSession, base: str) -> DataFrame:
    tables = [load_table(spark, base, n) for n in ("fact_invoices", "fact_exchange_rates")]
    return invoices.net_sales_by_invoice(load_model(spark, base), *tables)


def reconcile_invoices_with_sales(spark: SparkSession, base: str) -> DataFrame:
    sales, billed = (load_table(spark, base, n) for n in ("fact_sales_monthly", "fact_invoices"))
    return invoices.reconcile_invoices_with_sales(sales, billed)


def products_invoiced_together(spark: SparkSession, base: str) -> DataFrame:
    shared_root(spark)
    billed, products = (load_table(spark, base, n) for n in ("fact_invoices", "dim_product"))
    return invoices.products_invoiced_together(billed, products)


def stream_invoices_to_monthly_sales(spark: SparkSession, base: str) -> DataFrame:
    state = fresh_folder(spark, "stream_invoices_to_monthly_sales")
    invoice_stream.run_invoice_stream(spark, _feed(base, "fact_invoices"), state)
    return invoice_stream.read_invoiced_sales(spark, state)


def stream_overdue_invoice_alerts(spark: SparkSession, base: str) -> DataFrame:
    state = fresh_folder(spark, "stream_overdue_invoice_alerts")
    overdue.run_overdue_alerts(spark, _feed(base, "fact_sales_monthly"), _feed(base, "fact_invoices"), state)
    return overdue.read_overdue_alerts(spark, state)


def stream_buying_periods(spark: SparkSession, base: str) -> DataFrame:
    state = fresh_folder(spark, "stream_buying_periods")
    buying_periods.run_buying_periods(spark, _feed(base, "fact_invoices"), state)
    return buying_periods.read_buying_periods(spark, state)


# What moved net sales


def net_sales_by_market_at_sale(spark: SparkSession, base: str) -> DataFrame:
    return impact.net_sales_by_market_at_sale(_w(spark, base), load_table(spark, base, "dim_customer_history"))


def net_sales_bridge(spark: SparkSession, base: str) -> DataFrame:
    return impact.net_sales_bridge(waterfall.waterfall(load_model(spark, base), with_cells=True))


def restatement_impact_on_net_sales(spark: SparkSession, base: str) -> DataFrame:
    return impact.restatement_impact_on_net_sales(load_model(spark, base), load_restatements(spark, base))


def preview_next_price_list(spark: SparkSession, base: str) -> DataFrame:
    return impact.preview_next_price_list(load_model(spark, base), 2022)


def net_sales_missed_by_reports(spark: SparkSession, base: str) -> DataFrame:
    shared_root(spark)
    return missed.net_sales_missed_by_reports(load_model(spark, base))


def net_sales_revision_history(spark: SparkSession, base: str) -> DataFrame:
    return revisions.net_sales_revision_history(load_model(spark, base), load_restatements(spark, base))


def price_effect_on_units(spark: SparkSession, base: str) -> DataFrame:
    shared_root(spark)
    return price_effect.price_effect_on_units(load_model(spark, base))


# Corrections feed


def restatement_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return restatements.restatement_outcomes(load_restatements(spark, base))


def new_and_lost_customers(spark: SparkSession, base: str) -> DataFrame:
    return activity.new_and_lost_customers(load_model(spark, base))


# Approximate aggregates


def approx_distinct_customers_by_market(spark: SparkSession, base: str) -> DataFrame:
    return approximate.approx_distinct_customers_by_market(load_model(spark, base))


def approx_quantity_quantiles_by_market(spark: SparkSession, base: str) -> DataFrame:
    return approximate.approx_quantity_quantiles_by_market(load_model(spark, base))


def approx_top_products_by_units(spark: SparkSession, base: str) -> DataFrame:
    return approximate.approx_top_products_by_units(load_model(spark, base))


# Segmentation and forecast


def customer_value_segments(spark: SparkSession, base: str) -> DataFrame:
    shared_root(spark)
    return segments.customer_value_segments(waterfall.waterfall(load_model(spark, base), with_cells=True))


def forecast_market_net_sales(spark: SparkSession, base: str) -> DataFrame:
    m = load_model(spark, base)
    latest = m.sales.select(last_complete_year()).first()[0]
    w = waterfall.waterfall(m)
    return forecast.forecast_market_net_sales(w.where(F.col("fiscal_year") <= F.lit(latest)))


# Jobs that write tables into a fresh folder under the session's checkpoint directory


def load_sales_model(spark: SparkSession, base: str) -> DataFrame:
    return loading.load_sales_model(spark, base, fresh_folder(spark, "load_sales_model"))


def stamp_fiscal_year(spark: SparkSession, base: str) -> DataFrame:
    out = fresh_folder(spark, "stamp_fiscal_year")
    stamping.write_stamped_sales(load_model(spark, base).sales, out)
    return stamping.read_stamped_sales(spark, out)


def net_sales(spark: SparkSession, base: str) -> DataFrame:
    # A job that names its table resumes it after a stop; each finished year is kept.
    table = spark.conf.get(NET_SALES_TABLE, None) or fresh_folder(spark, "net_sales")
    net_sales_table.write_net_sales(spark, load_model(spark, base), table, years_per_job=1)
    return net_sales_table.read_net_sales(spark, table)


def apply_sales_restatements(spark: SparkSession, base: str) -> DataFrame:
    out = fresh_folder(spark, "apply_sales_restatements")
    corrections.write_corrected_sales(
        load_model(spark, base).sales, load_restatements(spark, base), out
    )
    return corrections.read_corrected_sales(spark, out)


def refresh_net_sales_incremental(spark: SparkSession, base: str) -> DataFrame:
    m = load_model(spark, base)
    table = fresh_folder(spark, "refresh_net_sales_incremental")
    net_sales_table.write_net_sales(spark, m, table, once=True)
    net_sales_table.refresh_net_sales(spark, m, load_restatements(spark, base), table)
    return net_sales_table.read_net_sales(spark, table)


def close_sales_month(spark: SparkSession, base: str) -> DataFrame:
    """June 2022, closed at the start of August."""
    closed_at = dt.datetime(2022, 8, 1, tzinfo=dt.timezone.utc)
    return month_close.close_sales_month(
        spark,
        load_model(spark, base),
        load_restatements(spark, base),
        load_table(spark, base, "fact_invoices"),
        dt.date(2022, 6, 1),
        closed_at,
        fresh_folder(spark, "close_sales_month"),
    )


def budget_next_fiscal_year(spark: SparkSession, base: str) -> DataFrame:
    return budget.budget_next_fiscal_year(spark, load_model(spark, base), 2023, fresh_folder(spark, "budget_next_fiscal_year"))


def register_sql_views(spark: SparkSession, base: str) -> DataFrame:
    sql_views.register_sql_views(spark, load_model(spark, base))
    return spark.sql(
        "SELECT get_fiscal_year(date) AS fiscal_year, count(*) AS waterfall_rows, "
        "sum(net_sales) AS net_sales FROM net_sales GROUP BY get_fiscal_year(date)"
    )


def sql_callable_reports(spark: SparkSession, base: str) -> DataFrame:
    """One sample call of each report function, as rows of report, item and value."""
    sql_views.register_sql_views(spark, load_model(spark, base))
    return spark.sql(SAMPLE_REPORT_CALLS)


def finance_report_pack(spark: SparkSession, base: str) -> DataFrame:
    out = fresh_folder(spark, "finance_report_pack")
    return report_pack.finance_report_pack(spark, load_model(spark, base), FISCAL_YEAR, out)


# Streams over the corrections feed


def _feed(base: str, name: str = "sales_restatements") -> str:
    """A feed as a glob, which a stream can read both as one file and as a folder of files."""
    return f"{base}/{name}.parque[t]"


def stream_sales_restatements(spark: SparkSession, base: str) -> DataFrame:
    state = fresh_folder(spark, "stream_sales_restatements")
    streams.run_restatement_stream(spark, _feed(base), state)
    return streams.corrected_sales(spark, load_model(spark, base).sales, state)


def restatement_volume_by_week(spark: SparkSession, base: str) -> DataFrame:
    state = fresh_folder(spark, "restatement_volume_by_week")
    streams.run_weekly_volume_stream(spark, _feed(base), state)
    return streams.read_weekly_volume(spark, state)


def stream_corrected_units_by_market(spark: SparkSession, base: str) -> DataFrame:
    m = load_model(spark, base)
    state = fresh_folder(spark, "stream_corrected_units_by_market")
    streams.run_corrected_units_stream(spark, m.sales, m.customers, _feed(base), state)
    return streams.read_corrected_units(spark, state)
