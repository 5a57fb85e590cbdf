"""Spreadsheet extracts: newest-first slices of tables with every cell as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def cell_text(c: Column, dtype: T.DataType) -> Column:
    """One cell as spreadsheet text: '' for NULL and NaN, Yes/No for booleans, a fixed
    UTC timestamp format, nested values as JSON text, everything else as its text."""
    if isinstance(dtype, T.BooleanType):
        text = F.when(c, F.lit("Yes")).when(~c, F.lit("No"))
    elif isinstance(dtype, T.TimestampType | T.TimestampNTZType):
        text = F.date_format(c, TIMESTAMP_TEXT)
    elif isinstance(dtype, T.DoubleType | T.FloatType):
        text = F.when(~F.isnan(c), c.cast("string"))
    elif isinstance(dtype, T.ArrayType | T.MapType | T.StructType):
        text = F.to_json(c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def render_cells(df: DataFrame) -> DataFrame:
    """Every column of ``df`` rendered as text, same names and order."""
    return df.select(*[cell_text(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


def extract(df: DataFrame, name: str, newest: str, limit: int = 1000) -> DataFrame:
    """The newest ``limit`` rows by ``newest`` (ties by every column in table order),
    as (extract, row_number, cells). The top-k runs first, so the numbering window
    sees at most ``limit`` rows and the table is never sorted whole."""
    order = [F.col(newest).desc_nulls_last(), *[F.col(c).asc() for c in df.columns]]
    top = df.orderBy(*order).limit(limit)
    cells = F.array(*[cell_text(F.col(f.name), f.dataType) for f in df.schema.fields])
    return top.select(
        F.lit(name).alias("extract"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("row_number"),
        cells.alias("cells"),
    )
