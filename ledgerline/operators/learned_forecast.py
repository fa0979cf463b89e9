"""Next month's revenue by a model that is trained on past months and tested on held-out ones."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import exact_sum
from ledgerline.session import materialize

# A slice's usual level is its mean over so many past months.
LEVEL_OVER = 12
# The model sees how far the means of so many past months lie from that level.
MEANS_OVER = (1, 3)
# Before it has seen any month, the model expects the usual level. So many examples outweigh that.
PRIOR_EXAMPLES = 3.0


def monthly_slices(s: DataFrame, dimensions: tuple[str, ...]) -> DataFrame:
    """Revenue per slice and month, where ``t`` counts months from year 0, in one pass."""
    values = [F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions]
    slices = F.array(F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("value")), *values)
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    return (
        s.where("order_date is not null")
        .select(month.alias("t"), "total_price", F.inline(slices))
        .where("value is not null")
        .groupBy("dimension", "value", "t")
        .agg(exact_sum("total_price").alias("revenue"))
    )


def _with_signs(monthly: DataFrame) -> DataFrame:
    """Every month of each slice up to the latest of all, those without sales included.

    level is the usual level, x0.. are the signs that the model goes by and y is
    what it should say. All are on a scale that is logarithmic for large amounts of
    either sign, so that a month with an exceptional sale doesn't rule the model.
    """
    latest = monthly.agg(F.max("t")).scalar()
    grid = monthly.groupBy("dimension", "value").agg(F.min("t").alias("first"), F.count("t").alias("months"))
    grid = grid.select("dimension", "value", "months", F.explode(F.sequence("first", latest)).alias("t"))
    filled = grid.join(monthly, ["dimension", "value", "t"], "left").fillna(0.0, ["revenue"])
    in_order = Window.partitionBy("dimension", "value").orderBy("t")

    def mean(months: int) -> Column:
        return F.avg(F.asinh("revenue")).over(in_order.rowsBetween(1 - months, 0))

    signs = {f"x{i}": mean(n) - mean(LEVEL_OVER) for i, n in enumerate(MEANS_OVER)} | {f"x{len(MEANS_OVER)}": F.lit(1.0)}
    following = F.lead("revenue").over(in_order)
    return filled.withColumns(
        signs | {"level": mean(LEVEL_OVER), "following": following, "y": F.asinh(following) - mean(LEVEL_OVER), "latest": latest}
    )


def _fit(sums: list) -> list[float]:
    """Weights of the signs by least squares, from sums of products over the examples."""
    n = len(MEANS_OVER) + 1
    products, targets = PRIOR_EXAMPLES * np.eye(n), np.zeros(n)
    for row in sums:
        products += [[row[f"p{min(i, j)}{max(i, j)}"] for j in range(n)] for i in range(n)]
        targets += [row[f"y{i}"] for i in range(n)]
    return np.linalg.solve(products, targets).tolist()


def learned_revenue_forecast(
    s: DataFrame, dimensions: tuple[str, ...] = ("country", "category"), held_out: int = 6
) -> DataFrame:
    """Revenue of the month after the latest one, for the whole selection and each value of each dimension.

    One model serves all slices: it learns how far a slice returns to its level of
    the past year after a month or a quarter above or below it. forecast_error is
    the mean absolute error over the last ``held_out`` months by a model trained on
    the months before them, and repeat_error that of repeating the month before;
    both are null for slices without such months. months counts the months with sales.
    """
    known = _with_signs(materialize(monthly_slices(s, dimensions)))
    x = [F.col(f"x{i}") for i in range(len(MEANS_OVER) + 1)]
    tested = F.col("t") >= F.col("latest") - held_out
    sums = [F.sum(x[i] * x[j]).alias(f"p{i}{j}") for i in range(len(x)) for j in range(i, len(x))]
    sums += [F.sum(c * F.col("y")).alias(f"y{i}") for i, c in enumerate(x)]
    # Two rows at most: the examples before the held-out months, and those in them.
    examples = known.where("y is not null").groupBy(tested.alias("tested")).agg(*sums).collect()

    def predicted(rows: list) -> Column:
        return F.sinh(reduce(Column.__add__, [c * w for c, w in zip(x, _fit(rows))], F.col("level")))

    def mean_error(forecast: Column) -> Column:
        return F.avg(F.when(tested, F.abs(forecast - F.col("following"))))

    is_last = F.col("t") == F.col("latest")
    following_month = F.max("latest") + 1
    return known.groupBy("dimension", "value").agg(
        F.max("months").alias("months"),
        F.format_string("%04d-%02d", F.floor(following_month / 12), following_month % 12 + 1).alias("next_month"),
        F.max(F.when(is_last, predicted(examples))).alias("predicted_revenue"),
        mean_error(predicted([r for r in examples if not r["tested"]])).alias("forecast_error"),
        mean_error(F.col("revenue")).alias("repeat_error"),
    )
