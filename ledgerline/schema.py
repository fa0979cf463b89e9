"""The sales fact table: ten nullable columns, one row per order line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SALES_COLUMNS: tuple[str, ...] = (
    "order_id",
    "order_date",
    "customer_name",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "total_price",
    "country",
    "payment_mode",
)

MEASURES: tuple[str, ...] = ("quantity", "unit_price", "total_price")
TEXT_COLUMNS: tuple[str, ...] = tuple(
    c for c in SALES_COLUMNS if c not in MEASURES and c != "order_date"
)

# Columns an upload must carry, in the order a rejection names them.
REQUIRED_COLUMNS: tuple[str, ...] = (
    "order_id",
    "order_date",
    "customer_name",
    "product_name",
    "quantity",
    "unit_price",
    "total_price",
)

# Values given to optional dimensions when an upload has no such column.
DIMENSION_DEFAULTS: dict[str, str] = {
    "category": "General",
    "country": "India",
    "payment_mode": "Unknown",
}

_TYPES: dict[str, T.DataType] = {
    "order_date": T.TimestampNTZType(),
    "quantity": T.DoubleType(),
    "unit_price": T.DoubleType(),
    "total_price": T.DoubleType(),
}

SALES_SCHEMA = T.StructType(
    [T.StructField(c, _TYPES.get(c, T.StringType()), True) for c in SALES_COLUMNS]
)

SALES_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SALES_SCHEMA.fields)


def sales_columns() -> list[Column]:
    """The ten columns, cast to the store's types, in table order."""
    return [F.col(f.name).cast(f.dataType).alias(f.name) for f in SALES_SCHEMA.fields]


def conform(df: DataFrame) -> DataFrame:
    """Project any frame holding the ten columns onto the store schema."""
    return df.select(*sales_columns())
