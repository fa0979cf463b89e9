"""Customers whose names are one typing error apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.cohorts import customer_directory, name_key


def customer_name_typos(s: DataFrame) -> DataFrame:
    """All pairs of customers whose names differ by one character added, dropped or replaced, or two neighbours swapped.

    Names are compared in the form in which ``customer_directory`` merges them.

    No name is compared with all others. Every name with one character dropped, or
    two swapped, is looked up among the names; names that differ in one character
    are equal once it is blanked out at the same place. Each join therefore finds
    only true pairs.
    """
    customer = F.struct(
        F.col("customer_name").alias("name"), F.col("order_count").alias("orders"), F.col("total_spent").alias("spent")
    )
    names = customer_directory(s).select(name_key("customer_name").alias("key"), customer.alias("customer"))
    at = F.col("at")
    places = names.select("*", F.explode(F.sequence(F.lit(1), F.length("key"))).alias("at"))
    before, here = F.substr("key", F.lit(1), at - 1), F.substr("key", at, F.lit(1))
    following, after = F.substr("key", at + 1, F.lit(1)), F.substr("key", at + 1)

    edits = F.array(F.concat(before, after), F.concat(before, following, here, F.substr("key", at + 2)))
    edited = places.select("key", "customer", F.explode(edits).alias("edited")).where("edited <> key")
    looked_up = edited.select(F.col("customer").alias("a"), "edited").join(
        names.select(F.col("customer").alias("b"), F.col("key").alias("edited")), "edited"
    )
    blanked = places.select("customer", "at", before.alias("before"), after.alias("after"))
    replaced = (
        blanked.withColumnRenamed("customer", "a")
        .join(blanked.withColumnRenamed("customer", "b"), ["at", "before", "after"])
        .where("a.name < b.name")
    )
    pairs = looked_up.select("a", "b").unionByName(replaced.select("a", "b"))
    ordered = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return ordered.select(
        F.col("a.name").alias("name_a"),
        F.col("b.name").alias("name_b"),
        F.col("a.orders").alias("orders_a"),
        F.col("b.orders").alias("orders_b"),
        F.col("a.spent").alias("spent_a"),
        F.col("b.spent").alias("spent_b"),
    )
