"""grossnet: gross-to-net sales analytics on Apache Spark.

A retail star schema (customer and product masters, monthly sales, yearly list
prices, yearly pre-invoice discounts and per-sale post-invoice deductions) is
turned into a gross-to-net revenue waterfall in exact decimals on a
September-to-August fiscal calendar, and reported on by market, region,
customer, product and time. Every operator is a function from DataFrames to a
lazy DataFrame built from built-in Spark expressions, so Catalyst plans the
joins, pushes filters into the Parquet scans and combines aggregates map-side.
"""

from grossnet.sources.model import SalesModel, load_model, load_restatements

__all__ = ["SalesModel", "load_model", "load_restatements"]
