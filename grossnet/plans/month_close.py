"""Month-end closing: one month's sales as known at the closing time, valued, checked and stored.

Every table under the output folder has one folder per month, so closing a month
again replaces that month alone:

- ``sales``: the month's sales after the corrections known by then
- ``quarantine``: invalid corrections of the month's sales, with the reason
- ``net_sales``: the month's waterfall rows
- ``differences``: sales whose units differ from their invoices
- ``figures``: the month's figures per market
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.functions.measures import TOTAL, total
from grossnet.operators.invoices import reconcile_invoices_with_sales
from grossnet.operators.restatements import apply_sales_restatements, invalid_changes
from grossnet.operators.waterfall import net_sales
from grossnet.sources.model import SalesModel


def month_folder(out: str, table: str, month: dt.date) -> str:
    return f"{out.rstrip('/')}/{table}/month={month:%Y-%m-%d}"


def close_sales_month(
    spark: SparkSession, m: SalesModel, changes: DataFrame, invoices: DataFrame, month: dt.date, closed_at: dt.datetime, out: str
) -> DataFrame:
    """Close the month that begins on ``month`` and return its stored figures per market.

    ``closed_at`` is a time with a time zone; corrections made from then on are ignored. Repeated rows of all tables
    count once. The month's range of dates reaches the scans of sales, deductions, corrections and invoices.
    """
    if month.day != 1:
        raise ValueError(f"month must be the first day of a month, got {month}")
    if closed_at.tzinfo is None:
        raise ValueError("closed_at needs a time zone")
    end = (month + dt.timedelta(days=31)).replace(day=1)
    within = lambda frame, day="date": frame.where((F.col(day) >= F.lit(month)) & (F.col(day) < F.lit(end)))

    def stored(frame: DataFrame, table: str) -> DataFrame:
        path = month_folder(out, table, month)
        frame.write.mode("overwrite").parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    known = within(changes).where(F.col("changed_at") < F.lit(closed_at))
    stored(invalid_changes(known), "quarantine")
    sales = stored(apply_sales_restatements(within(m.sales), known), "sales")
    billed = within(invoices, "invoice_date").dropDuplicates(["invoice_id"])
    stored(reconcile_invoices_with_sales(sales, billed, only_invoiced_months=False), "differences")
    in_month = replace(m, sales=sales, post_deductions=within(m.post_deductions))
    valued = stored(net_sales(in_month.without_repeats()), "net_sales")
    return stored(market_figures(m.customers, sales, billed, valued), "figures")


def market_figures(customers: DataFrame, sales: DataFrame, invoices: DataFrame, valued: DataFrame) -> DataFrame:
    """Units sold and invoiced, sales without a waterfall row, and gross and net sales per market.

    All three sources are summed by customer first, so no join meets more than one row of a customer from each.
    Unknown customers share the null market.
    """
    none = F.lit(0).cast("long")
    line_units = F.aggregate("lines", none, lambda units, line: units + F.coalesce(line["quantity"], none))
    count = lambda rows: F.count(F.lit(1)).alias(rows)
    parts = [
        sales.groupBy("customer_code").agg(F.sum("sold_quantity").alias("units"), count("sales")),
        invoices.groupBy("customer_code").agg(F.sum(line_units).alias("invoiced_units")),
        valued.groupBy("customer_code").agg(
            count("valued"), total(F.col("total_gross_price")).alias("gross_sales"), total(F.col("net_sales")).alias("net_sales")
        ),
    ]
    by_customer = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    markets = customers.select("customer_code", "market").dropDuplicates(["customer_code"])
    of = lambda c: F.coalesce(F.sum(c), none)
    amount = lambda c: F.coalesce(total(F.col(c)), F.lit(0).cast(TOTAL)).alias(c)
    return by_customer.join(markets, "customer_code", "left").groupBy("market").agg(
        of("units").alias("units"),
        of("invoiced_units").alias("invoiced_units"),
        (of("sales") - of("valued")).alias("dropped_sales"),
        amount("gross_sales"),
        amount("net_sales"),
    )
