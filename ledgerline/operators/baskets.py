"""Products that customers buy in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Products of an order that are paired by one task; larger orders are cut into blocks of about this size.
BLOCK = 256


def products_bought_together(s: DataFrame, block: int = BLOCK) -> DataFrame:
    """Each pair of different products that some order holds, and how much more often than chance.

    lift is the share of orders with both, over the product of the shares of
    orders with either. Lines without an order id count for none.

    A very large order would give one task all its pairs. So its products are
    dealt into blocks, and each two blocks are paired on their own. Orders that
    fit into one block are paired as they are.
    """
    items = s.where("order_id is not null and product_name is not null").select("order_id", "product_name").distinct()
    total = s.agg(F.count_distinct("order_id")).scalar()
    each = items.groupBy("product_name").agg(F.count("order_id").alias("orders"))

    sizes = items.groupBy("order_id").agg(F.ceil(F.count("product_name") / block).cast("int").alias("blocks"), F.count("product_name").alias("n"))
    dealt = items.join(sizes.where("n > 1").drop("n"), "order_id")
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("product_name"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("order_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "product_name")

    second = dealt.withColumnsRenamed({"own": "own_b", "product_name": "product_b"})
    pairs = dealt.withColumnRenamed("product_name", "product_a").join(second, ["order_id", "low", "high"])
    pairs = pairs.where("product_a < product_b and (low = high or own <> own_b)")
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count("order_id").alias("orders_together"))

    counts = pairs.join(each.toDF("product_a", "orders_a"), "product_a").join(each.toDF("product_b", "orders_b"), "product_b")
    lift = F.col("orders_together").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counts.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH s AS (SELECT * FROM order_lines WHERE order_date IS NOT NULL AND order_id IS NOT NULL),
items AS (SELECT DISTINCT order_id, product_name FROM s WHERE product_name IS NOT NULL),
each AS (SELECT product_name, count(*) AS orders FROM items GROUP BY product_name),
pairs AS (
  SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS orders_together
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_name < b.product_name GROUP BY ALL)
SELECT product_a, product_b, orders_together, x.orders AS orders_a, y.orders AS orders_b,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM s) / (x.orders::DOUBLE * y.orders) AS lift
FROM pairs JOIN each x ON x.product_name = product_a JOIN each y ON y.product_name = product_b
"""
