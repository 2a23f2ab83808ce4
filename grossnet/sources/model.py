"""Schemas of the sales model and readers that enforce them.

The six tables of the model are read with declared Spark types; a missing
column fails the read instead of silently becoming null. ``SalesModel`` bundles
the six lazy DataFrames so operators can take one argument.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grossnet.functions.cells import cell_column, in_cells

MONEY = T.DecimalType(18, 2)
PRICE = T.DecimalType(15, 4)
RATE = T.DecimalType(5, 4)

SCHEMAS: dict[str, T.StructType] = {
    "dim_customer": T.StructType(
        [
            T.StructField("customer_code", T.LongType()),
            T.StructField("customer", T.StringType()),
            T.StructField("platform", T.StringType()),
            T.StructField("channel", T.StringType()),
            T.StructField("market", T.StringType()),
            T.StructField("region", T.StringType()),
        ]
    ),
    "dim_product": T.StructType(
        [
            T.StructField("product_code", T.StringType()),
            T.StructField("division", T.StringType()),
            T.StructField("segment", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("product", T.StringType()),
            T.StructField("variant", T.StringType()),
        ]
    ),
    "fact_sales_monthly": T.StructType(
        [
            T.StructField("date", T.DateType()),
            T.StructField("product_code", T.StringType()),
            T.StructField("customer_code", T.LongType()),
            T.StructField("sold_quantity", T.LongType()),
            T.StructField("fiscal_year", T.IntegerType()),
        ]
    ),
    "fact_gross_price": T.StructType(
        [
            T.StructField("product_code", T.StringType()),
            T.StructField("fiscal_year", T.IntegerType()),
            T.StructField("gross_price", PRICE),
        ]
    ),
    "fact_pre_invoice_deductions": T.StructType(
        [
            T.StructField("customer_code", T.LongType()),
            T.StructField("fiscal_year", T.IntegerType()),
            T.StructField("pre_invoice_discount_pct", RATE),
        ]
    ),
    "fact_post_invoice_deductions": T.StructType(
        [
            T.StructField("customer_code", T.LongType()),
            T.StructField("product_code", T.StringType()),
            T.StructField("date", T.DateType()),
            T.StructField("discounts_pct", RATE),
            T.StructField("other_deductions_pct", RATE),
        ]
    ),
    "sales_restatements": T.StructType(
        [
            T.StructField("change_id", T.LongType()),
            T.StructField("date", T.DateType()),
            T.StructField("customer_code", T.LongType()),
            T.StructField("product_code", T.StringType()),
            T.StructField("sold_quantity", T.LongType()),
            T.StructField("op", T.StringType()),
            T.StructField("changed_at", T.TimestampType()),
            T.StructField("source_file", T.StringType()),
        ]
    ),
    "dim_customer_history": T.StructType(
        [
            T.StructField("customer_code", T.LongType()),
            T.StructField("valid_from", T.DateType()),
            T.StructField("channel", T.StringType()),
            T.StructField("market", T.StringType()),
            T.StructField("region", T.StringType()),
        ]
    ),
    "fact_invoices": T.StructType(
        [
            T.StructField("invoice_id", T.LongType()),
            T.StructField("invoice_date", T.DateType()),
            T.StructField("customer_code", T.LongType()),
            T.StructField("currency", T.StringType()),
            T.StructField(
                "lines",
                T.ArrayType(
                    T.StructType(
                        [
                            T.StructField("product_code", T.StringType()),
                            T.StructField("quantity", T.LongType()),
                        ]
                    )
                ),
            ),
        ]
    ),
    "fact_exchange_rates": T.StructType(
        [
            T.StructField("currency", T.StringType()),
            T.StructField("valid_from", T.DateType()),
            T.StructField("units_per_base", T.DecimalType(18, 6)),
        ]
    ),
}

# Key columns of each table; a key identifies a row once exact repeats are removed.
KEYS: dict[str, tuple[str, ...]] = {
    "dim_customer": ("customer_code",),
    "dim_product": ("product_code",),
    "fact_sales_monthly": ("date", "customer_code", "product_code"),
    "fact_gross_price": ("product_code", "fiscal_year"),
    "fact_pre_invoice_deductions": ("customer_code", "fiscal_year"),
    "fact_post_invoice_deductions": ("customer_code", "product_code", "date"),
}

# Tables with a row per sale.
FACTS = ("fact_sales_monthly", "fact_post_invoice_deductions")

# Measure columns of each table; the masters have none.
MEASURES: dict[str, tuple[str, ...]] = {
    "dim_customer": (),
    "dim_product": (),
    "fact_sales_monthly": ("sold_quantity",),
    "fact_gross_price": ("gross_price",),
    "fact_pre_invoice_deductions": ("pre_invoice_discount_pct",),
    "fact_post_invoice_deductions": ("discounts_pct", "other_deductions_pct"),
}

MODEL_TABLES = tuple(KEYS)


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``: ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table at ``path`` with the declared schema of ``name``.

    The files are listed once and their own schema is checked, so a missing
    column raises ``ValueError`` rather than reading as null. Columns come back
    in declared order and with declared types. A column is cast only where the
    file's type differs from the declared one, so filters on columns that
    already have the declared type still reach the Parquet scan.
    """
    schema = SCHEMAS[name]
    frame = spark.read.parquet(path)
    found = {f.name: f.dataType for f in frame.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in found]
    if missing:
        raise ValueError(f"{name} at {path} lacks columns {missing}")
    return frame.select(
        *[
            F.col(f.name) if found[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


@dataclass(frozen=True)
class SalesModel:
    """The six DataFrames of the sales star schema."""

    customers: DataFrame
    products: DataFrame
    sales: DataFrame
    prices: DataFrame
    pre_deductions: DataFrame
    post_deductions: DataFrame

    def with_sales(self, sales: DataFrame) -> "SalesModel":
        """The same model over another monthly sales table (for example corrected sales)."""
        return replace(self, sales=sales)

    def without_repeats(self) -> "SalesModel":
        """The same model with every row once. Rows with an equal key are copies, so the key tells them.

        Sales and post-invoice deductions are put in their cells first and stay there for later joins.
        """
        once = {n: t.dropDuplicates(list(KEYS[n])) for n, t in self.tables().items() if n not in FACTS}
        placed = {n: in_cells(t) for n, t in self.tables().items() if n in FACTS}
        once |= {n: t.dropDuplicates([cell_column(t), *KEYS[n]]) for n, t in placed.items()}
        return model_from_tables(once)

    def tables(self) -> dict[str, DataFrame]:
        """The six tables under their table names."""
        return {
            "dim_customer": self.customers,
            "dim_product": self.products,
            "fact_sales_monthly": self.sales,
            "fact_gross_price": self.prices,
            "fact_pre_invoice_deductions": self.pre_deductions,
            "fact_post_invoice_deductions": self.post_deductions,
        }


def model_from_tables(tables: dict[str, DataFrame]) -> SalesModel:
    """Bundle six DataFrames given under their table names."""
    return SalesModel(
        customers=tables["dim_customer"],
        products=tables["dim_product"],
        sales=tables["fact_sales_monthly"],
        prices=tables["fact_gross_price"],
        pre_deductions=tables["fact_pre_invoice_deductions"],
        post_deductions=tables["fact_post_invoice_deductions"],
    )


def load_model(spark: SparkSession, base: str) -> SalesModel:
    """Read the six model tables stored as ``<base>/<table>.parquet``."""
    return model_from_tables({n: read_table(spark, table_path(base, n), n) for n in MODEL_TABLES})


def load_catalog_model(spark: SparkSession, database: str | None = None) -> SalesModel:
    """Bundle the six model tables registered in the session catalog."""
    prefix = f"{database}." if database else ""
    return model_from_tables(
        {n: spark.table(prefix + n).select(*SCHEMAS[n].fieldNames()) for n in MODEL_TABLES}
    )


def load_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as ``<base>/<name>.parquet``."""
    return read_table(spark, table_path(base, name), name)


def load_restatements(spark: SparkSession, base: str) -> DataFrame:
    """Read the corrections feed stored as ``<base>/sales_restatements.parquet``."""
    return load_table(spark, base, "sales_restatements")
