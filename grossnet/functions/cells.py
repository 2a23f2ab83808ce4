"""Cells, in which sales meet their deductions, customers and products after one shuffle.

Customers are dealt over the rows of a grid and products over its columns. A row
with a customer and a product goes to the cell where the two cross. A master row
is copied to every cell of its row or column of the grid. So any number of joins
and aggregates that name the cell among their keys run inside the cells, however
large the masters are, and the sales of a hot customer or product still spread
over a whole row or column. There are about as many cells as the session has
shuffle partitions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _grid(rows: DataFrame) -> tuple[int, int]:
    """Height and width of the grid."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    height = math.isqrt(partitions)
    return height, partitions // height


def cell_column(rows: DataFrame) -> str:
    """Name of the column with the cell. It tells the grid, so rows of two grids never meet by mistake."""
    height, width = _grid(rows)
    return f"__cell_{height}x{width}"


def cells_of(rows: DataFrame) -> list[str]:
    """The column with the cell if ``rows`` have it. Sums that also group by it are taken without a shuffle."""
    return [c for c in rows.columns if c == cell_column(rows)]


def _line(code: str, lines: int) -> Column:
    return F.pmod(F.hash(code), F.lit(lines))


def _placed(rows: DataFrame, line: Column, column: Column) -> DataFrame:
    height, width = _grid(rows)
    cell = cell_column(rows)
    return rows.withColumn(cell, line * width + column).repartitionById(height * width, F.col(cell))


def in_cells(rows: DataFrame) -> DataFrame:
    """``rows`` with a ``customer_code`` and a ``product_code``, each in its cell. Rows that have their cell stay there."""
    if cell_column(rows) in rows.columns:
        return rows
    height, width = _grid(rows)
    return _placed(rows, _line("customer_code", height), _line("product_code", width))


def customers_in_cells(master: DataFrame) -> DataFrame:
    """A copy of every row in each cell that can hold its ``customer_code``."""
    height, width = _grid(master)
    copies = master.withColumn("__copy", F.explode(F.sequence(F.lit(0), F.lit(width - 1))))
    return _placed(copies, _line("customer_code", height), F.col("__copy")).drop("__copy")


def products_in_cells(master: DataFrame) -> DataFrame:
    """A copy of every row in each cell that can hold its ``product_code``."""
    height, width = _grid(master)
    copies = master.withColumn("__copy", F.explode(F.sequence(F.lit(0), F.lit(height - 1))))
    return _placed(copies, F.col("__copy"), _line("product_code", width)).drop("__copy")
