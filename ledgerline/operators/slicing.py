"""Slicing the store the way a dashboard request does.

A slice keeps dated rows, applies exact dimension filters, then a named date
range. Ranges are relative to the *anchor*: the latest order date left after
the dimension filters, never the wall clock. The anchor is one scalar
subquery over the pruned, filtered scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import exact_sum, ntz_literal

DATE_RANGES: tuple[str, ...] = (
    "all_time",
    "last_7_days",
    "last_30_days",
    "this_month",
    "last_month",
    "this_year",
    "last_year",
)

# The dimension each request parameter filters; 'brand' picks a product name.
FILTER_COLUMNS: dict[str, str] = {
    "category": "category",
    "country": "country",
    "brand": "product_name",
}

NO_FILTER = "all"


@dataclass(frozen=True)
class SalesFilter:
    """The four request parameters. ``None`` or ``'all'`` switch a dimension off;
    a ``None`` date range means ``all_time``."""

    date_range: str | None = "all_time"
    category: str | None = None
    country: str | None = None
    brand: str | None = None

    def __post_init__(self) -> None:
        if self.date_range is None:
            object.__setattr__(self, "date_range", "all_time")
        if self.date_range not in DATE_RANGES:
            raise ValueError(
                f"unknown date range {self.date_range!r}; expected one of {', '.join(DATE_RANGES)}"
            )

    def dimensions(self) -> dict[str, str]:
        """Active dimension filters as {column: value}."""
        out = {}
        for param, column in FILTER_COLUMNS.items():
            value = getattr(self, param)
            if value is not None and value != NO_FILTER:
                out[column] = value
        return out


def range_bounds(date_range: str, anchor: Column) -> tuple[Column | None, Column | None]:
    """Inclusive lower and exclusive upper bound of a named range around ``anchor``.

    ``None`` means unbounded. Bounds are zone-less timestamps.
    """
    if date_range == "all_time":
        return None, None
    if date_range == "last_7_days":
        return anchor - F.expr("INTERVAL 7 DAYS"), None
    if date_range == "last_30_days":
        return anchor - F.expr("INTERVAL 30 DAYS"), None
    day = anchor.cast("date")
    month_start = F.trunc(day, "month")
    year_start = F.trunc(day, "year")
    if date_range == "this_month":
        return month_start.cast("timestamp_ntz"), None
    if date_range == "last_month":
        return F.add_months(month_start, -1).cast("timestamp_ntz"), month_start.cast("timestamp_ntz")
    if date_range == "this_year":
        return year_start.cast("timestamp_ntz"), None
    if date_range == "last_year":
        return F.add_months(year_start, -12).cast("timestamp_ntz"), year_start.cast("timestamp_ntz")
    raise ValueError(f"unknown date range {date_range!r}")


def in_range(ts: Column, lower: Column | None, upper: Column | None) -> Column:
    cond = F.lit(True)
    if lower is not None:
        cond = cond & (ts >= lower)
    if upper is not None:
        cond = cond & (ts < upper)
    return cond


def filter_dimensions(sales: DataFrame, flt: SalesFilter) -> DataFrame:
    """Dated rows matching the dimension filters exactly (before any date range)."""
    out = sales.where(F.col("order_date").isNotNull())
    for column, value in flt.dimensions().items():
        out = out.where(F.col(column) == F.lit(value))
    return out


def slice_sales(sales: DataFrame, flt: SalesFilter | None = None) -> DataFrame:
    """The order lines a request sees; one output row per kept input row."""
    flt = flt or SalesFilter()
    dated = filter_dimensions(sales, flt)
    if flt.date_range == "all_time":
        return dated
    anchor = dated.agg(F.max("order_date")).scalar()
    lower, upper = range_bounds(flt.date_range, anchor)
    return dated.where(in_range(F.col("order_date"), lower, upper))


def imputed_slice(sales: DataFrame, as_of) -> DataFrame:
    """All rows, with undated ones stamped with ``as_of`` instead of dropped."""
    stamp = ntz_literal(as_of)
    return sales.withColumn("order_date", F.coalesce(F.col("order_date"), stamp))


def range_totals(sales: DataFrame) -> DataFrame:
    """Rows, revenue, orders and first/last date of every named range, unfiltered.

    One scan: each row is tagged with the ranges it falls in (bounds come
    from a one-row anchor), then a single grouped aggregate runs.
    """
    dated = sales.where(F.col("order_date").isNotNull()).select(
        "order_id", "order_date", "total_price"
    )
    anchor = dated.agg(F.max("order_date")).scalar()
    tags = []
    for name in DATE_RANGES:
        lower, upper = range_bounds(name, anchor)
        tags.append(F.when(in_range(F.col("order_date"), lower, upper), F.lit(name)))
    tagged = dated.withColumn("date_range", F.explode(F.array(*tags))).where(
        F.col("date_range").isNotNull()
    )
    found = tagged.groupBy("date_range").agg(
        F.count(F.lit(1)).alias("rows"),
        exact_sum("total_price").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    spark = sales.sparkSession
    names = spark.createDataFrame([(n, i) for i, n in enumerate(DATE_RANGES)], "date_range string, ord int")
    return (
        names.join(found, "date_range", "left")
        .select(
            "date_range",
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            "first_date",
            "last_date",
            "ord",
        )
        .orderBy("ord")
        .drop("ord")
    )


SLICE_SALES_SQL = "SELECT * FROM order_lines WHERE order_date IS NOT NULL"

# The as-of clock used by the registered query.
IMPUTED_SLICE_SQL = """
SELECT order_id, coalesce(order_date, TIMESTAMP '2025-01-31 00:00:00') AS order_date,
       customer_name, product_name, category, quantity, unit_price, total_price, country, payment_mode
FROM order_lines
"""

RANGE_TOTALS_SQL = """
WITH d AS (SELECT * FROM order_lines WHERE order_date IS NOT NULL),
a AS (SELECT max(order_date) AS t FROM d),
b AS (SELECT * FROM (VALUES
   (0, 'all_time', NULL, NULL),
   (1, 'last_7_days', (SELECT t FROM a) - INTERVAL 7 DAY, NULL),
   (2, 'last_30_days', (SELECT t FROM a) - INTERVAL 30 DAY, NULL),
   (3, 'this_month', date_trunc('month', (SELECT t FROM a)), NULL),
   (4, 'last_month', date_trunc('month', (SELECT t FROM a)) - INTERVAL 1 MONTH, date_trunc('month', (SELECT t FROM a))),
   (5, 'this_year', date_trunc('year', (SELECT t FROM a)), NULL),
   (6, 'last_year', date_trunc('year', (SELECT t FROM a)) - INTERVAL 1 YEAR, date_trunc('year', (SELECT t FROM a)))
 ) v(ord, date_range, lo, hi))
SELECT b.date_range, count(d.order_date)::BIGINT AS rows,
       coalesce(sum(CAST(d.total_price AS DECIMAL(18,4)))::DOUBLE, 0.0) AS revenue,
       count(DISTINCT d.order_id)::BIGINT AS orders,
       min(d.order_date) AS first_date, max(d.order_date) AS last_date
FROM b LEFT JOIN d ON (b.lo IS NULL OR d.order_date >= b.lo) AND (b.hi IS NULL OR d.order_date < b.hi)
GROUP BY b.date_range, b.ord ORDER BY b.ord
"""
