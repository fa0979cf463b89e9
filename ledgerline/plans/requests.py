"""Answer every logged dashboard request at once.

A naive answer runs one slice per request, i.e. one scan of the store per
request. Here all requests are answered together:

1. Requests are reduced to distinct filter keys. A key's *mask* says which
   dimensions it filters; the others are blanked to '', so every join key is
   a non-null string.
2. Each key's anchor (the latest date it selects) comes from a table of latest
   dates per (category, country, product). The anchor fixes the bounds of all
   named ranges.
3. Store rows are copied once per mask in use and joined to the keys as they are
   read; only their sums and distinct ids are shuffled. One number then tells
   all ranges that a copy falls in, a bit for each, so nothing is copied for a
   range.
4. Rows and revenue are summed per key and set of ranges. For distinct orders
   and customers, the sets are united per (key, id) first. The unfiltered key
   matches every row, but its ids spread over all tasks.

The keys are broadcast if they are few; otherwise both sides are shuffled and
adaptive execution splits the partition of the unfiltered key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import exact_sum, ratio
from ledgerline.operators.slicing import DATE_RANGES, FILTER_COLUMNS, NO_FILTER, in_range, range_bounds

_PARAMS = tuple(FILTER_COLUMNS)  # category, country, brand
_DIMS = tuple(FILTER_COLUMNS.values())  # category, country, product_name
_KEY = ["_mask", *[f"_k{i}" for i in range(len(_DIMS))]]

# Up to this many filter keys (three names, an anchor and its bounds each) are broadcast.
BROADCAST_KEYS = 100_000


def _expand(df: DataFrame, masks: list[int], keep: list[str]) -> DataFrame:
    """One copy of each row per mask: masked-in dimensions keep their value
    (rows where it is null are dropped), masked-out ones become ''."""
    variants = []
    for m in masks:
        present = F.lit(True)
        fields = [F.lit(m).alias("_mask")]
        for i, d in enumerate(_DIMS):
            if m & (1 << i):
                present = present & F.col(d).isNotNull()
                fields.append(F.col(d).alias(f"_k{i}"))
            else:
                fields.append(F.lit("").alias(f"_k{i}"))
        variants.append(F.when(present, F.struct(*fields)))
    return df.select(*keep, F.inline(F.array(*variants))).where(F.col("_mask").isNotNull())


def _keyed_requests(requests: DataFrame) -> DataFrame:
    """request_id, whether its range is known, the range's bit and the filter key."""
    range_name = F.coalesce(F.col("date_range"), F.lit("all_time"))
    filters = [F.when(F.col(p) != NO_FILTER, F.col(p)) for p in _PARAMS]
    mask = sum((F.when(f.isNotNull(), 1 << i).otherwise(0) for i, f in enumerate(filters)), F.lit(0))
    return requests.select(
        "request_id",
        range_name.isin(*DATE_RANGES).alias("valid"),
        F.array_position(F.array(*map(F.lit, DATE_RANGES)), range_name).cast("int").alias("_range"),
        mask.alias("_mask"),
        *[F.coalesce(f, F.lit("")).alias(f"_k{i}") for i, f in enumerate(filters)],
    )


def _range_bits(anchored: DataFrame) -> tuple[DataFrame, Column]:
    """``anchored`` with the bounds of every range, and the set of ranges that ``order_date`` falls in."""
    bounds, bits = {}, F.lit(0)
    for i, name in enumerate(DATE_RANGES):
        limits = []
        for side, bound in zip(("lower", "upper"), range_bounds(name, F.col("_anchor"))):
            if bound is not None:
                bounds[f"_{side}{i}"] = bound
            limits.append(None if bound is None else F.col(f"_{side}{i}"))
        bits = bits + F.when(in_range(F.col("order_date"), *limits), 1 << i).otherwise(0)
    return anchored.select(*_KEY, *[b.alias(n) for n, b in bounds.items()]), bits


def request_kpis(requests: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per request: validity and the headline numbers of its slice."""
    reqs = _keyed_requests(requests)
    keys = reqs.where("valid").select(*_KEY).distinct()
    # At most 2 ** 3 rows.
    in_use = {r["_mask"]: r["count"] for r in keys.groupBy("_mask").count().collect()}
    masks = sorted(in_use)

    dated = sales.where(F.col("order_date").isNotNull())
    latest = dated.groupBy(*_DIMS).agg(F.max("order_date").alias("_latest"))
    anchored = (
        _expand(latest, masks, ["_latest"])
        .join(keys, _KEY, "left_semi")
        .groupBy(*_KEY)
        .agg(F.max("_latest").alias("_anchor"))
    )
    bounded, bits = _range_bits(anchored)
    if sum(in_use.values()) <= BROADCAST_KEYS:
        bounded = F.broadcast(bounded)
    rows = (
        _expand(dated, masks, ["order_date", "order_id", "customer_name", "total_price"])
        .join(bounded, _KEY)
        .select(*_KEY, bits.alias("_ranges"), "order_id", "customer_name", "total_price")
    )

    sums = rows.groupBy(*_KEY, "_ranges").agg(
        F.count(F.lit(1)).alias("rows"), exact_sum("total_price").alias("total_revenue")
    )
    ids = F.array(
        F.struct(F.lit(True).alias("_is_order"), F.col("order_id").alias("_id")),
        F.struct(F.lit(False).alias("_is_order"), F.col("customer_name").alias("_id")),
    )
    distinct = (
        rows.select(*_KEY, "_ranges", F.inline(ids))
        .where(F.col("_id").isNotNull())
        .groupBy(*_KEY, "_is_order", "_id")
        .agg(F.bit_or("_ranges").alias("_ranges"))
        .groupBy(*_KEY, "_ranges")
        .agg(
            F.count_if("_is_order").alias("total_orders"),
            F.count_if(~F.col("_is_order")).alias("total_customers"),
        )
    )
    # One row per key and range in place of one per key and set of ranges.
    members = F.array(*[F.when(F.col("_ranges").bitwiseAND(1 << i) != 0, i + 1) for i in range(len(DATE_RANGES))])
    per_range = (
        sums.unionByName(distinct, allowMissingColumns=True)
        .withColumn("_range", F.explode(F.array_compact(members)))
        .groupBy(*_KEY, "_range")
        .agg(
            F.sum("rows").alias("rows"),
            exact_sum("total_revenue").alias("total_revenue"),
            F.sum("total_orders").alias("total_orders"),
            F.sum("total_customers").alias("total_customers"),
        )
    )
    out = reqs.join(per_range, [*_KEY, "_range"], "left")

    def measure(value: Column | str, zero) -> Column:
        value = F.col(value) if isinstance(value, str) else value
        return F.when(F.col("valid"), F.coalesce(value, F.lit(zero)))

    return out.select(
        "request_id",
        "valid",
        measure("rows", 0).cast("bigint").alias("rows"),
        measure("total_revenue", 0.0).alias("total_revenue"),
        measure("total_orders", 0).cast("bigint").alias("total_orders"),
        measure("total_customers", 0).cast("bigint").alias("total_customers"),
        measure(ratio("total_revenue", "total_orders"), 0.0).alias("avg_order_value"),
    )


REQUEST_KPIS_SQL = """
WITH r AS (
  SELECT request_id,
         coalesce(date_range, 'all_time') IN ('all_time', 'last_7_days', 'last_30_days', 'this_month',
             'last_month', 'this_year', 'last_year') AS valid,
         coalesce(date_range, 'all_time') AS dr,
         CASE WHEN category IS NULL OR category = 'all' THEN NULL ELSE category END AS fc,
         CASE WHEN country IS NULL OR country = 'all' THEN NULL ELSE country END AS fn,
         CASE WHEN brand IS NULL OR brand = 'all' THEN NULL ELSE brand END AS fb
  FROM slice_requests),
d AS (SELECT * FROM order_lines WHERE order_date IS NOT NULL),
a AS (
  SELECT r.*, (SELECT max(order_date) FROM d
               WHERE (r.fc IS NULL OR d.category = r.fc) AND (r.fn IS NULL OR d.country = r.fn)
                 AND (r.fb IS NULL OR d.product_name = r.fb)) AS anchor
  FROM r),
b AS (
  SELECT a.*,
    CASE dr WHEN 'last_7_days' THEN anchor - INTERVAL 7 DAY
            WHEN 'last_30_days' THEN anchor - INTERVAL 30 DAY
            WHEN 'this_month' THEN date_trunc('month', anchor)
            WHEN 'last_month' THEN date_trunc('month', anchor) - INTERVAL 1 MONTH
            WHEN 'this_year' THEN date_trunc('year', anchor)
            WHEN 'last_year' THEN date_trunc('year', anchor) - INTERVAL 1 YEAR END AS lo,
    CASE dr WHEN 'last_month' THEN date_trunc('month', anchor)
            WHEN 'last_year' THEN date_trunc('year', anchor) END AS hi
  FROM a),
m AS (
  SELECT b.request_id, count(d.order_date) AS n,
         sum(CAST(d.total_price AS DECIMAL(18,4)))::DOUBLE AS rev,
         count(DISTINCT d.order_id) AS o, count(DISTINCT d.customer_name) AS c
  FROM b LEFT JOIN d ON b.valid AND b.anchor IS NOT NULL
     AND (b.fc IS NULL OR d.category = b.fc) AND (b.fn IS NULL OR d.country = b.fn)
     AND (b.fb IS NULL OR d.product_name = b.fb)
     AND (b.lo IS NULL OR d.order_date >= b.lo) AND (b.hi IS NULL OR d.order_date < b.hi)
  GROUP BY b.request_id)
SELECT r.request_id, r.valid,
       CASE WHEN r.valid THEN m.n::BIGINT END AS rows,
       CASE WHEN r.valid THEN coalesce(m.rev, 0.0) END AS total_revenue,
       CASE WHEN r.valid THEN m.o::BIGINT END AS total_orders,
       CASE WHEN r.valid THEN m.c::BIGINT END AS total_customers,
       CASE WHEN r.valid THEN CASE WHEN m.o = 0 THEN 0.0 ELSE coalesce(m.rev, 0.0) / m.o END END
         AS avg_order_value
FROM r JOIN m USING (request_id)
"""
