"""Product names that are spellings of one another, and lasting changes in how much a category sells."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesgeo.operators.cleaning import valid_purchases
from salesgeo.operators.components import connected_components
from salesgeo.operators.spelling import close_texts
from salesgeo.plans.line_quality import normalize_category
from salesgeo.plans.purchase_reports import daily_category_counts
from salesgeo.sources.tables import open_tables

#: Shorter names must agree in full.
LEAST_LENGTH = 8
#: Days that a level must last, and what a further level costs in units of noise times log of days.
LEAST_DAYS = 7
LEVEL_PRICE = 3


def spelling_groups(names: DataFrame) -> DataFrame:
    """``(category, name, main_name, purchases)`` of the names of ``(category, name, purchases)`` that have other spellings.

    ``category`` is normalized and rows are distinct.  Names in one normalized form always
    group; longer ones also when two edits separate them and their words with digits agree,
    so that one model is never taken for another.
    """
    spelled = names.withColumn("_text", normalize_category("name"))
    spelled = spelled.withColumn("_node", F.md5(F.to_json(F.struct("category", "_text"))))
    texts = spelled.where(F.char_length("_text") >= LEAST_LENGTH).select("category", "_text", "_node").distinct()
    models = F.filter(F.split("_text", " "), lambda word: word.rlike("[0-9]"))
    links = close_texts(texts.withColumn("_models", F.array_join(models, " ")), ["category", "_models"], "_text", "_node")
    groups = connected_components(links).select(F.col("node").alias("_node"), "component")
    grouped = spelled.join(groups, "_node", "left").withColumn("_group", F.coalesce("component", "_node"))
    # The main name has the most purchases, then the least text in binary order.
    most = grouped.groupBy("_group", "purchases").agg(F.min("name").alias("_name"), F.count(F.lit(1)).alias("_n"))
    most = most.groupBy("_group").agg(F.max_by("_name", "purchases").alias("main_name"), F.sum("_n").alias("_names"))
    return grouped.join(most.where("_names > 1"), "_group").select("category", "name", "main_name", "purchases")


def product_spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Product names of a category that are probably misspellings of one another, with a main name for each group."""
    valid = valid_purchases(open_tables(spark, folder).purchase_lines)
    counts = valid.groupBy("category", "name").agg(F.count(F.lit(1)).alias("purchases"))
    counts = counts.withColumn("category", normalize_category("category")).groupBy("category", "name").agg(F.sum("purchases").alias("purchases"))
    return spelling_groups(counts)


class _Split:
    """The levels of the first days of a series: exact squared error and where levels begin."""

    __slots__ = ("error", "cuts")

    def __init__(self, error: Fraction, cuts: tuple[int, ...]) -> None:
        self.error, self.cuts = error, cuts

    def beats(self, other: _Split, price: float) -> bool:
        """Whether this split costs less; of equal ones the fewest cuts win, then the earliest first difference."""
        if len(self.cuts) == len(other.cuts):
            return (self.error, self.cuts) < (other.error, other.cuts)
        difference = float(self.error - other.error) + (len(self.cuts) - len(other.cuts)) * price
        return difference < 0 or difference == 0 and len(self.cuts) < len(other.cuts)


def level_changes(values: list[int], least: int = LEAST_DAYS) -> list[int]:
    """The places where a series moves to a new level, such that error and number of levels cost least together.

    Every split of the first days builds on the best split of fewer days, so the result is exact.
    """
    days = len(values)
    steps = sum((b - a) ** 2 for a, b in zip(values, values[1:]))
    if days < 2 * least or steps == 0:
        return []
    price = LEVEL_PRICE * steps / (2 * (days - 1)) * math.log(days)
    sums = np.cumsum([0, *values], dtype=object)
    squares = np.cumsum([0, *(v * v for v in values)], dtype=object)
    rough, rough_squares = sums.astype(float), squares.astype(float)
    best: dict[int, _Split] = {0: _Split(Fraction(0), ())}
    cost = np.full(days + 1, np.inf)
    cost[0] = -price
    for day in range(least, days + 1):
        first = np.arange(0, day - least + 1)
        totals = cost[first] + price + rough_squares[day] - rough_squares[first] - (rough[day] - rough[first]) ** 2 / (day - first)
        # Rounding may hide the best of nearly equal splits, so these are compared exactly.
        close = np.flatnonzero(totals <= totals.min() + 1e-9 * (1 + rough_squares[day]))
        for at in close.tolist():
            error = squares[day] - squares[at] - Fraction((sums[day] - sums[at]) ** 2, day - at)
            split = _Split(best[at].error + error, (*best[at].cuts, at) if at else ())
            if day not in best or split.beats(best[day], price):
                best[day] = split
        cost[day] = float(best[day].error) + len(best[day].cuts) * price
    return list(best[days].cuts)


def shifts_of(counts: DataFrame) -> DataFrame:
    """``(category, shift_day, mean_before, mean_after)`` from daily ``(event_day, category, quantity)``.

    Days without any purchase of any category are no days of the series; a category without
    purchases on one of the others has 0.
    """
    days = counts.select("event_day").distinct()
    # One row per calendar day: numbered in one task.
    days = days.select("event_day", F.row_number().over(Window.orderBy("event_day")).alias("_day"), F.count(F.lit(1)).over(Window.partitionBy()).alias("_days"))

    def shifts(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.zeros(int(rows["_days"].iloc[0]), dtype=object)
        values[rows["_day"].to_numpy() - 1] = rows["quantity"].tolist()
        cuts = level_changes(values.tolist())
        edges = [0, *cuts, len(values)]
        means = [float(sum(values[a:b])) / (b - a) for a, b in zip(edges, edges[1:])]
        return pd.DataFrame({"category": rows["category"].iloc[0], "_day": [c + 1 for c in cuts], "mean_before": means[:-1], "mean_after": means[1:]})

    series = counts.join(F.broadcast(days), "event_day").select("category", "_day", "_days", "quantity")
    found = series.groupBy("category").applyInPandas(shifts, "category string, _day int, mean_before double, mean_after double")
    return found.join(days, "_day").select("category", F.col("event_day").alias("shift_day"), "mean_before", "mean_after")


def category_sales_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which the daily purchases of a category moved to a new lasting level."""
    daily = daily_category_counts(spark, folder).where(F.col("event_day").isNotNull())
    merged = daily.withColumn("category", normalize_category("category")).groupBy("event_day", "category").agg(F.sum("quantity").alias("quantity"))
    return shifts_of(merged)
