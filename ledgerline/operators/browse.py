"""Record browsing: paging, substring search, picker values and duplicates.

These read the whole store, dated or not, and never the dashboard slice.
Paging and search order rows by date, newest first, then by every other
column, so that the order is total and pages never overlap or shift.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import ascii_lower, contains_pattern, strip_blank
from ledgerline.operators.ranking import ordered_index
from ledgerline.schema import SALES_COLUMNS
from ledgerline.session import materialize

PAGE_SIZE = 50
SEARCH_LIMIT = 50
# Columns a search term is matched against.
SEARCH_COLUMNS: tuple[str, ...] = ("order_id", "customer_name", "product_name")
# Terms that one projection tests as literal patterns.
INLINE_TERMS = 500
# The newest lines, about so many, are searched first.
NEWEST_LINES = 100_000


def newest_first() -> list[Column]:
    """Total order: date descending (nulls last), then the other columns ascending."""
    rest = [F.col(c).asc_nulls_first() for c in SALES_COLUMNS if c != "order_date"]
    return [F.col("order_date").desc_nulls_last(), *rest]


def browse_page(sales: DataFrame, page: int = 1, per_page: int = PAGE_SIZE) -> DataFrame:
    """One page of stored lines, newest first, with 1-based positions.

    Each task keeps only its best ``page * per_page`` rows before the merge,
    so early pages cost one scan.
    """
    if page < 1:
        raise ValueError("pages are numbered from 1")
    start = (page - 1) * per_page
    rows = sales.orderBy(*newest_first()).offset(start).limit(per_page)
    return rows.select(
        (F.lit(start) + F.row_number().over(Window.orderBy(*newest_first()))).cast("bigint").alias("position"),
        *SALES_COLUMNS,
    )


def page_info(sales: DataFrame, page: int = 1, per_page: int = PAGE_SIZE) -> DataFrame:
    """Total rows, page count and the row range ``page`` shows."""
    n = F.count(F.lit(1))
    return sales.agg(n.cast("bigint").alias("total_records")).select(
        "total_records",
        F.ceil(F.col("total_records") / F.lit(per_page)).cast("bigint").alias("total_pages"),
        F.lit((page - 1) * per_page + 1).cast("bigint").alias("first_row"),
        F.least(F.lit(page * per_page), F.col("total_records")).cast("bigint").alias("last_row"),
    )


def _term_patterns(terms: DataFrame) -> DataFrame:
    return (
        terms.select("term_id", strip_blank(F.col("q")).alias("q"))
        .where(F.col("q") != "")
        .select("term_id", contains_pattern(F.col("q")).alias("_pattern"))
    )


def _matching_values(sales: DataFrame, column: str, patterns: list[tuple[int, str]], inline_terms: int) -> DataFrame:
    """Each distinct value of a column that some term matches, with the ids of these terms as ``_<column>``."""
    values = sales.select(column).where(F.col(column).isNotNull()).distinct().withColumn("_folded", ascii_lower(F.col(column)))
    parts = []
    for at in range(0, len(patterns), inline_terms):
        tags = [F.when(F.col("_folded").like(pattern), F.lit(term_id)) for term_id, pattern in patterns[at : at + inline_terms]]
        parts.append(values.select(column, F.array_compact(F.array(*tags)).alias("_ids")))
    found = reduce(DataFrame.unionByName, parts)
    return found.groupBy(column).agg(F.flatten(F.collect_list("_ids")).alias(f"_{column}")).where(F.size(f"_{column}") > 0)


def _matches(lines: DataFrame, patterns: list[tuple[int, str]], limit: int, inline_terms: int) -> DataFrame:
    """Up to ``limit`` lines per pattern, newest first, with their positions."""
    none = F.array().cast("array<bigint>")
    for column in SEARCH_COLUMNS if patterns else ():
        lines = lines.join(_matching_values(lines, column, patterns, inline_terms), column, "left")
    found = [F.coalesce(f"_{column}", none) for column in SEARCH_COLUMNS] if patterns else [none]
    matches = lines.select(*SALES_COLUMNS, F.explode(F.array_distinct(F.concat(*found))).alias("term_id"))
    per_term = Window.partitionBy("term_id").orderBy(*newest_first())
    return (
        matches.withColumn("position", F.row_number().over(per_term).cast("int"))
        .where(F.col("position") <= limit)
        .select("term_id", "position", *SALES_COLUMNS)
    )


def _newest_days(sales: DataFrame, lines: int) -> DataFrame:
    """The lines of the latest days that have ``lines`` lines together, or all dated ones."""
    day = F.col("order_date").cast("date")
    per_day = sales.where(F.col("order_date").isNotNull()).groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    running = per_day.withColumn("later", F.sum("n").over(Window.orderBy(F.desc("day"))) - F.col("n"))
    first = running.where(F.col("later") < lines).agg(F.min("day").alias("day")).first()["day"]
    return sales.where(F.col("order_date") >= F.lit(first).cast("timestamp_ntz"))


def search_sales(
    sales: DataFrame,
    terms: DataFrame,
    limit: int = SEARCH_LIMIT,
    inline_terms: int = INLINE_TERMS,
    newest_lines: int = NEWEST_LINES,
) -> DataFrame:
    """Up to ``limit`` lines per search term whose id, customer or product contains it.

    ``%`` and ``_`` are wildcards, a backslash is literal, and only ASCII
    letters ignore case. Blank terms match nothing.

    Ids and names repeat on many lines, so terms are matched against their
    distinct values, as literal patterns of which one projection holds
    ``inline_terms``. The lines then look up the terms of their values. No line is
    ever paired with every term.

    The newest days, with about ``newest_lines`` lines, are searched first. Terms
    that find ``limit`` lines there are answered, since older lines come after
    those. Only the other terms, which match few lines, are looked for in the
    whole store, so the lines to be ranked don't grow with the common terms.
    """
    patterns = [(r["term_id"], r["_pattern"]) for r in _term_patterns(terms).collect()]  # they become part of the plan
    lines = sales.select(*SALES_COLUMNS)
    newest = materialize(_matches(_newest_days(lines, newest_lines), patterns, limit, inline_terms))
    answered = {r["term_id"] for r in newest.where(F.col("position") == limit).select("term_id").collect()}
    rest = [(term_id, pattern) for term_id, pattern in patterns if term_id not in answered]
    full = newest.join(newest.where(F.col("position") == limit).select("term_id"), "term_id", "left_semi")
    return full.unionByName(_matches(lines, rest, limit, inline_terms))


# Picker dimensions and the column each lists.
PICKERS: dict[str, str] = {"categories": "category", "countries": "country", "brands": "product_name"}


def filter_options(sales: DataFrame) -> DataFrame:
    """Distinct non-null values per picker, numbered in code-point order."""
    pairs = F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(c).alias("value")) for d, c in PICKERS.items()]
    )
    values = (
        sales.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .distinct()
    )
    return ordered_index(values, [F.col("value")], group_by=["dimension"], name="position")


def duplicate_line_report(sales: DataFrame) -> DataFrame:
    """Rows stored more than once (all ten columns equal, nulls equal), with counts."""
    return (
        sales.groupBy(*SALES_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .withColumn("copies", F.col("copies").cast("bigint"))
    )


_NEWEST_FIRST_SQL = (
    "order_date DESC NULLS LAST, order_id ASC NULLS FIRST, customer_name ASC NULLS FIRST, "
    "product_name ASC NULLS FIRST, category ASC NULLS FIRST, quantity ASC NULLS FIRST, "
    "unit_price ASC NULLS FIRST, total_price ASC NULLS FIRST, country ASC NULLS FIRST, "
    "payment_mode ASC NULLS FIRST"
)

BROWSE_PAGE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_NEWEST_FIRST_SQL}) AS BIGINT) AS position, *
FROM order_lines ORDER BY {_NEWEST_FIRST_SQL} LIMIT 50
"""

PAGE_INFO_SQL = """
SELECT count(*)::BIGINT AS total_records, CAST(ceil(count(*) / 50.0) AS BIGINT) AS total_pages,
       1::BIGINT AS first_row, least(50, count(*))::BIGINT AS last_row
FROM order_lines
"""

FILTER_OPTIONS_SQL = """
WITH v AS (
  SELECT DISTINCT 'categories' AS dimension, category AS value FROM order_lines WHERE category IS NOT NULL
  UNION ALL SELECT DISTINCT 'countries', country FROM order_lines WHERE country IS NOT NULL
  UNION ALL SELECT DISTINCT 'brands', product_name FROM order_lines WHERE product_name IS NOT NULL)
SELECT dimension, value,
       row_number() OVER (PARTITION BY dimension ORDER BY value)::BIGINT AS position
FROM v
"""

DUPLICATE_LINE_REPORT_SQL = """
SELECT order_id, order_date, customer_name, product_name, category, quantity, unit_price,
       total_price, country, payment_mode, count(*)::BIGINT AS copies
FROM order_lines GROUP BY ALL HAVING count(*) > 1
"""

_TRANSLATE = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

SEARCH_SALES_SQL = f"""
WITH t AS (
  SELECT term_id, regexp_replace(q, '^\\s+|\\s+$', '', 'g') AS q FROM search_terms),
p AS (SELECT term_id, '%' || replace(translate(q, {_TRANSLATE}), '\\', '\\\\') || '%' AS pat
      FROM t WHERE q <> ''),
m AS (
  SELECT p.term_id, o.* FROM order_lines o JOIN p ON
     translate(o.order_id, {_TRANSLATE}) LIKE p.pat ESCAPE '\\'
  OR translate(o.customer_name, {_TRANSLATE}) LIKE p.pat ESCAPE '\\'
  OR translate(o.product_name, {_TRANSLATE}) LIKE p.pat ESCAPE '\\'),
r AS (SELECT *, row_number() OVER (PARTITION BY term_id ORDER BY {_NEWEST_FIRST_SQL}) AS position FROM m)
SELECT term_id, CAST(position AS INTEGER) AS position, order_id, order_date, customer_name, product_name,
       category, quantity, unit_price, total_price, country, payment_mode
FROM r WHERE position <= 50
"""
