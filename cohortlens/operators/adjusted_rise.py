"""The yearly rise of reported prevalence, adjusted for how studies were made.

Each fit is a least-squares line of the logarithm of prevalence on the year, with a
constant of its own for every level of the factors adjusted for. Rows are first summed
per combination of levels. The constants of one factor, the one with most levels, are
then taken out by its groups' means, which Spark sums. What remains is a small table of
products, as wide as the other factors have levels, and is solved in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What each row of the result adjusts for: the factor taken out by means, and the others.
ADJUSTMENTS = {"nothing": (None, []), "criterion": ("criterion", []), "method": ("method", []),
               "country": ("country", []), "all": ("country", ["criterion", "method"])}
MIDDLE_YEAR = 2000  # years are counted from here, which keeps their squares small

FIT = "adjusted_for string, studies long, yearly_change_pct double, lower_pct double, upper_pct double"


def _products(cells: DataFrame, taken_out: str | None, others: list[str]) -> DataFrame:
    """Sums of products of all pairs of columns (the year x, the outcome y and one
    indicator per level of ``others``), less what the means per ``taken_out`` explain."""
    group = F.struct(F.col(taken_out)) if taken_out else F.struct(F.lit(0))
    columns = [F.struct(F.lit(name).alias("of"), F.lit(None).cast("string").alias("level"), F.col(f"s{name}").alias("s"),
                        F.col(f"s{name}x").alias("x"), F.col(f"s{name}y").alias("y")) for name in "xy"]
    columns += [F.struct(F.lit(name).alias("of"), F.col(name).alias("level"), F.col("n").alias("s"),
                         F.col("sx").alias("x"), F.col("sy").alias("y")) for name in others]
    rows = cells.select(group.alias("group"), F.array(*columns).alias("columns"))
    # within a cell, an indicator is 1 throughout: its product with a column is that column's sum
    times = lambda a, b: (F.when(b["of"] == "x", a["x"]).when(b["of"] == "y", a["y"])
                          .when(a["of"].isin("x", "y"), a["s"]).otherwise(b["s"]))
    name = lambda c: F.struct(c["of"].alias("of"), c["level"].alias("level"))
    pairs = F.flatten(F.transform("columns", lambda a: F.transform("columns", lambda b: F.struct(
        name(a).alias("a"), name(b).alias("b"), times(a, b).alias("product")))))
    whole = rows.select(F.explode(pairs).alias("p")).select("p.*")
    sums = (rows.select("group", F.explode("columns").alias("c")).groupBy("group", name(F.col("c")).alias("a"))
            .agg(F.sum("c.s").alias("s")))
    sizes = cells.groupBy(group.alias("group")).agg(F.sum("n").alias("n"))
    means = (sums.join(sums.select("group", F.col("a").alias("b"), F.col("s").alias("t")), "group").join(sizes, "group")
             .select("a", "b", (-F.col("s") * F.col("t") / F.col("n")).alias("product")))
    total = sizes.select(F.struct(F.sum("n").cast("long").alias("studies"), F.count("*").alias("groups"))).scalar()
    return (whole.withColumn("raw", F.col("product")).unionByName(means.withColumn("raw", F.lit(0.0)))
            .groupBy("a", "b").agg(F.sum("product").alias("product"), F.sum("raw").alias("raw"))
            .select(F.concat_ws(" ", "a.of", F.coalesce(F.concat(F.lit("="), "a.level"), F.lit(""))).alias("a"),
                    F.concat_ws(" ", "b.of", F.coalesce(F.concat(F.lit("="), "b.level"), F.lit(""))).alias("b"),
                    "product", "raw", total["studies"].alias("studies"), total["groups"].alias("groups")))


def _solve(products: pd.DataFrame) -> pd.DataFrame:
    """The slope of the year with its limits, from the products of one adjustment."""
    table = products.pivot(index="a", columns="b", values="product")
    raw = products.set_index(["a", "b"])["raw"]
    studies, rank = int(products["studies"].iloc[0]), int(products["groups"].iloc[0])
    others = [name for name in table.index if name not in ("x ", "y ")]
    own = table.loc[["x ", "y "], ["x ", "y "]].to_numpy()
    if others:
        among = table.loc[others, others].fillna(0.0).to_numpy()
        size = np.sqrt(np.array([raw[name, name] for name in others]))
        values, vectors = np.linalg.eigh(among / np.outer(size, size))
        free = values > 1e-10
        rank += int(free.sum())
        along = vectors[:, free].T @ (table.loc[others, ["x ", "y "]].to_numpy() / size[:, None]) / np.sqrt(values[free])[:, None]
        own = own - along.T @ along
    change = lower = upper = None
    if own[0, 0] > 1e-11 * (raw["x ", "x "] + studies):
        rank += 1
        slope = own[0, 1] / own[0, 0]
        percent = lambda b: float(100 * np.expm1(b))
        change = percent(slope)
        if studies > rank:
            error = np.sqrt(max(own[1, 1] - slope * own[0, 1], 0.0) / (studies - rank) / own[0, 0])
            lower, upper = percent(slope - 1.96 * error), percent(slope + 1.96 * error)
    return pd.DataFrame({"adjusted_for": [products["adjusted_for"].iloc[0]], "studies": [studies],
                         "yearly_change_pct": [change], "lower_pct": [lower], "upper_pct": [upper]})


def adjusted_rise(studies: DataFrame) -> DataFrame:
    """One row per entry of ``ADJUSTMENTS``, with the change of prevalence per year in
    percent and its 95% limits; NULL where the studies don't determine them.

    ``studies`` has year_published, prevalence_per_1000, criterion, method and country;
    a factor that is NULL counts as a level of its own."""
    p = F.col("prevalence_per_1000")
    x, y = (F.col("year_published") - MIDDLE_YEAR).cast("double"), F.log(p)
    usable = F.col("year_published").isNotNull() & (p > 0) & (p < float("inf"))
    cells = (studies.filter(usable).groupBy("criterion", "method", "country")
             .agg(F.count("*").cast("double").alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"), F.sum(x * x).alias("sxx"),
                  F.sum(x * y).alias("sxy"), F.sum(x * y).alias("syx"), F.sum(y * y).alias("syy")).checkpoint())
    fits = None
    for name, (taken_out, others) in ADJUSTMENTS.items():
        part = _products(cells, taken_out, others).withColumn("adjusted_for", F.lit(name))
        fits = part if fits is None else fits.unionByName(part)
    rows = studies.sparkSession.createDataFrame([(name,) for name in ADJUSTMENTS], "adjusted_for string")
    found = fits.groupBy("adjusted_for").applyInPandas(_solve, FIT)
    return (rows.join(found, "adjusted_for", "left")
            .select("adjusted_for", F.coalesce("studies", F.lit(0).cast("long")).alias("studies"),
                    "yearly_change_pct", "lower_pct", "upper_pct"))
