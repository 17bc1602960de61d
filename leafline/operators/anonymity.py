"""Export user profiles as groups of similar users, none smaller than a given size.

All users start as one group. A group splits at the median of the number that
varies most in it, as long as both parts stay large enough. Groups of more than
IN_ONE_TASK users split through aggregates over the whole table; smaller ones are
each finished within a task. Both follow the same rule, so the limit never
changes the result.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leafline.operators.packs import AGE_VALUES, MARITAL_VALUES
from leafline.operators.profiles import user_profiles
from leafline.workspace import fresh_dir

MIN_USERS = 20
IN_ONE_TASK = 200_000
#: Steps that a number's range is cut into, to find medians of large groups.
GRID = 1 << 16
NUMBERS = ("age", "income", "marital", "risk")


def median(values: np.ndarray) -> float:
    """The value at position n / 2, rounded up, in ascending order."""
    at = (len(values) + 1) // 2 - 1
    return np.partition(values, at)[at]


def split_groups(values: np.ndarray, widths: np.ndarray, min_users: int) -> list[np.ndarray]:
    """The rows of each final group of ``values`` (users by numbers); ``widths`` are the ranges over all users."""
    done, waiting = [], [np.arange(len(values))]
    while waiting:
        rows = waiting.pop()
        own, best = values[rows], None
        for k in range(values.shape[1]):
            spread = own[:, k].max() - own[:, k].min()
            if widths[k] > 0 and spread > 0 and (best is None or spread / widths[k] > best[0]):
                low = own[:, k] <= median(own[:, k])
                if min_users <= low.sum() <= len(rows) - min_users:
                    best = (spread / widths[k], low)
        if best is None:
            done.append(rows)
        else:
            waiting += [rows[~best[1]], rows[best[1]]]
    return done


def _written(df: DataFrame) -> DataFrame:
    path = fresh_dir(df.sparkSession, "profile-groups")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _medians(users: DataFrame, number: str, low: float, width: float) -> DataFrame:
    """``group, median, below``: a number's median in each group and how many users have no more than it.

    The median's step on a grid comes first; only the different values within that step are put in order.
    """
    step = F.floor((F.col(number) - F.lit(low)) / F.lit(width or 1.0) * GRID)
    steps = users.groupBy("group", step.alias("step")).agg(F.count("*").alias("n"))
    order = Window.partitionBy("group").orderBy("step")
    reached = steps.select("group", "step", F.sum("n").over(order).alias("reached"), "n", F.sum("n").over(Window.partitionBy("group")).alias("all"))
    half = F.ceil(F.col("all") / 2)
    middle = _written(reached.where((F.col("reached") >= half) & (F.col("reached") - F.col("n") < half)).select(
        "group", F.col("step").alias("middle"), (F.col("reached") - F.col("n")).alias("before"), half.alias("half")))
    inside = users.select("group", F.col(number).alias("value"), step.alias("step")).join(middle, "group").where("step = middle")
    values = inside.groupBy("group", "before", "half", "value").agg(F.count("*").alias("n"))
    below = F.col("before") + F.sum("n").over(Window.partitionBy("group").orderBy("value"))
    return values.select("group", "half", "value", below.alias("below")).where("below >= half").groupBy("group").agg(
        F.min("value").alias("median"), F.min("below").alias("below"))


def _split_large(users: DataFrame, lows: Sequence[float], widths: Sequence[float], min_users: int, limit: int) -> DataFrame:
    """Split groups until none that can split has more than ``limit`` users; final large ones get negative numbers."""
    while True:
        spans = [(F.max(c) - F.min(c)).alias(f"{c}_span") for c in NUMBERS]
        sizes = _written(users.where("group > 0").groupBy("group").agg(F.count("*").alias("size"), *spans).where(F.col("size") > limit))
        if sizes.isEmpty():
            return users
        large, choices = users.join(sizes.select("group"), "group", "left_semi"), sizes
        for k, c in enumerate(NUMBERS):
            share = F.when((F.col("below") >= min_users) & (F.col("size") - F.col("below") >= min_users) & (F.col(f"{c}_span") > 0),
                           F.struct((F.col(f"{c}_span") / F.lit(widths[k] or 1.0)).alias("share"), F.lit(-k).alias("order"), F.col("median").cast("double").alias("median")))
            choices = choices.join(_medians(large, c, lows[k], widths[k]), "group").withColumn(f"{c}_split", share).drop("median", "below")
        best = _written(choices.select("group", F.greatest(*[f"{c}_split" for c in NUMBERS]).alias("best")))
        number: Column = F.lit(None).cast("double")
        for k, c in enumerate(NUMBERS):
            number = F.when(F.col("best.order") == -k, F.col(c).cast("double")).otherwise(number)
        large_group = F.when(F.col("best").isNull(), -F.col("group")).otherwise(2 * F.col("group") + (number > F.col("best.median")).cast("long"))
        joined = users.join(best.withColumn("large", F.lit(True)), "group", "left")
        users = _written(joined.select(F.when(F.col("large"), large_group).otherwise(F.col("group")).alias("group"), *NUMBERS))


def similar_groups(users: DataFrame, min_users: int = MIN_USERS, in_one_task: int = IN_ONE_TASK) -> DataFrame:
    """``<number>_from, <number>_to, users`` of each group of ``users``, which holds ``age, income, marital, risk``.

    Fewer than ``min_users`` users give no groups.
    """
    users = _written(users.select(F.lit(1).cast("long").alias("group"), *NUMBERS))
    edges = users.agg(*[f(c) for c in NUMBERS for f in (F.min, F.max)], F.count("*")).first()
    columns = ", ".join(f"{c}_from {t}, {c}_to {t}" for c, t in zip(NUMBERS, ("int", "int", "int", "double"))) + ", users long"
    if edges[-1] < min_users:
        return users.sparkSession.createDataFrame([], columns)
    lows, widths = np.array(edges[:-1:2], float), np.array(edges[1:-1:2], float) - np.array(edges[:-1:2], float)
    users = _split_large(users, lows.tolist(), widths.tolist(), min_users, in_one_task)

    def finish(group: pd.DataFrame) -> pd.DataFrame:
        values = group[list(NUMBERS)].to_numpy(float)
        rows = []
        for part in split_groups(values, widths, min_users):
            own = values[part]
            rows.append([x for pair in zip(own.min(0), own.max(0)) for x in pair] + [len(part)])
        return pd.DataFrame(rows, columns=[f"{c}_{end}" for c in NUMBERS for end in ("from", "to")] + ["users"])

    whole = users.where("group < 0").groupBy("group").agg(*[f(c).alias(f"{c}_{end}") for c in NUMBERS for f, end in ((F.min, "from"), (F.max, "to"))], F.count("*").alias("users"))
    return users.where("group > 0").groupBy("group").applyInPandas(finish, columns).unionByName(whole.drop("group"))


def profile_numbers(profiles: DataFrame) -> DataFrame:
    """``age, income, marital, risk`` of each profile; -1 stands for a missing or unknown value."""

    def position(column: str, values: Sequence[str]) -> Column:
        return F.coalesce(F.nullif(F.array_position(F.array(*map(F.lit, values)), F.col(column)), F.lit(0)) - 1, F.lit(-1)).cast("int")

    return profiles.select(position("age_group", AGE_VALUES).alias("age"), position("income_level", "01234").alias("income"),
                           position("marital_status", MARITAL_VALUES).alias("marital"), F.coalesce("risk_probability", F.lit(-1.0)).alias("risk"))


def anonymous_profiles(spark: SparkSession, base_dir: str, export: str | None = None) -> DataFrame:
    """Write the groups of all user profiles, without any id, to the folder ``export`` (by default a new one) and return them."""
    export = export or fresh_dir(spark, "profile-export")
    similar_groups(profile_numbers(user_profiles(spark, base_dir))).write.parquet(export)
    return spark.read.parquet(export)
