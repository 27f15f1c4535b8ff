"""Carriers across both feeds, and over time."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.percent import percent, round_half_up
from skyledger.operators.cleaning import clean_delay_causes
from skyledger.operators.records import distinct_records
from skyledger.plans.delay_star import delay_star_rows
from skyledger.session import stored
from skyledger.sources.tables import read_table

LEAST_SIMILARITY = 0.7
FUZZY_LETTERS = 5  # shorter words must be equal
NO_NAMES = ("", "empty", "unknown")
LEAST_MONTHS = 12


# Names spelled differently ------------------------------------------------------------


def _near(a: Column, b: Column) -> Column:
    """Whether two words are equal, or long ones that differ in one letter at most."""
    long_ = F.least(F.length(a), F.length(b)) >= FUZZY_LETTERS
    return (a == b) | (long_ & (F.levenshtein(a, b) <= 1))


def _total(words: Column) -> Column:
    return F.aggregate(words, F.lit(0.0), lambda total, word: total + word["weight"])


def name_matches(left: DataFrame, right: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Pairs of ``left(name)`` and ``right(name)`` with a ``similarity`` of ``least`` or more.

    Words weigh more the fewer names have them, so ``Airlines`` counts little.
    The similarity is the share of both names' weight that lies in words which
    the other name has too, give or take a letter.

    Names are compared only if they share a word that matters: without one of a
    name's heavy words, its shared words weigh less than ``least`` of it. Words
    that differ in one letter are equal once a letter is left out of them.
    """
    words = F.array_distinct(F.filter(F.split(F.lower("name"), r"[^\p{L}\p{N}]+"), lambda w: w != ""))
    both = left.select("name", F.lit(0).alias("side")).unionByName(right.select("name", F.lit(1).alias("side")))
    split = both.where("name is not null").distinct().select("name", "side", F.explode(words).alias("word"))
    holders = split.groupBy("word").agg(F.count_distinct("name").alias("names"))
    names = split.select("name").distinct().count()
    weighted = split.join(holders, "word").withColumn("weight", F.log1p(F.lit(names) / F.col("names")))
    listed = stored(weighted.groupBy("name", "side").agg(F.array_sort(F.collect_list(F.struct("weight", "word"))).alias("words")), "names")

    # From the lightest word on, those whose joint weight stays below the least share are not heavy.
    heavy = F.transform("words", lambda w, i: F.struct(
        w["word"].alias("word"), (_total(F.slice("words", F.lit(1), i + 1)) >= least * _total(F.col("words"))).alias("heavy")
    ))
    without = F.transform(F.sequence(F.lit(1), F.length("word")), lambda i: F.concat(
        F.substring("word", F.lit(1), i - 1), F.substring("word", i + 1, F.length("word"))
    ))
    keys = F.when(F.length("word") >= FUZZY_LETTERS, F.concat(F.array("word"), without)).otherwise(F.array("word"))
    keyed = listed.select("name", "side", F.inline(heavy)).select("name", "side", "heavy", F.explode(F.array_distinct(keys)).alias("key"))

    def side(number: int, prefix: str) -> DataFrame:
        return keyed.where(F.col("side") == number).select("key", F.col("name").alias(f"{prefix}_name"), F.col("heavy").alias(f"{prefix}_heavy"))

    pairs = side(0, "left").join(side(1, "right"), "key").where("left_heavy or right_heavy").select("left_name", "right_name").distinct()
    for number, prefix in ((0, "left"), (1, "right")):
        own = listed.where(F.col("side") == number).select(F.col("name").alias(f"{prefix}_name"), F.col("words").alias(f"{prefix}_words"))
        pairs = pairs.join(own, f"{prefix}_name")

    def shared(own: str, other: str) -> Column:
        return _total(F.filter(own, lambda w: F.exists(other, lambda o: _near(w["word"], o["word"]))))

    similarity = (shared("left_words", "right_words") + shared("right_words", "left_words")) / (
        _total(F.col("left_words")) + _total(F.col("right_words"))
    )
    return pairs.select("left_name", "right_name", similarity.alias("similarity")).where(F.col("similarity") >= least)


# Lasting shifts -------------------------------------------------------------------------


def best_segments(values: np.ndarray, least: int = LEAST_MONTHS) -> list[tuple[int, int]]:
    """Consecutive segments with the least squared distance from their means, plus a penalty for each.

    The penalty grows with the noise between neighbours. Of equally good cuts
    the fewest win, then the earliest. Worked out from the end, so that every
    rest of the series is solved once.
    """
    n = len(values)
    if n < 2 * least:
        return [(0, n)]
    penalty = np.mean(np.diff(values) ** 2) * np.log(n)  # twice half the mean squared difference
    sums = np.concatenate([[0.0], np.cumsum(values)])
    squares = np.concatenate([[0.0], np.cumsum(values**2)])
    cost, count, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = 0
    slack = 1e-9 * (1 + squares[n])
    for i in range(n - least, -1, -1):
        ends = np.r_[i + least : n + 1]
        own = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        total = np.maximum(own, 0) + penalty + cost[ends]
        good = np.flatnonzero(total <= total.min() + slack)
        best = good[np.argmin(count[ends[good]])]  # the first of the smallest
        cost[i], count[i], following[i] = total[best], count[ends[best]] + 1, ends[best]
    cuts = [0]
    while cuts[-1] < n:
        cuts.append(int(following[cuts[-1]]))
    return list(zip(cuts[:-1], cuts[1:], strict=True))


def lasting_shifts(rows: DataFrame) -> DataFrame:
    """Per carrier and airport, the spans of months in which its on-time level stayed the same against all flights.

    Flights are added up per month first, so a group has one row a month at most.
    """
    level = percent(F.sum("arr_flights") - F.sum("arr_del15"), F.sum("arr_flights"))
    period = (F.col("year") * 100 + F.col("month")).alias("period")
    national = rows.groupBy(period).agg(level.alias("national"))
    gaps = rows.groupBy("carrier", "airport", period).agg(level.alias("own")).join(national, "period")

    def cut(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("period")
        periods, values = months["period"].to_numpy(), months["gap"].to_numpy()
        return pd.DataFrame([
            (months["carrier"].iloc[0], months["airport"].iloc[0], periods[a], periods[b - 1], b - a, values[a:b].mean())
            for a, b in best_segments(values)
        ], columns=["carrier", "airport", "first_period", "last_period", "months", "gap_pp"])

    found = gaps.select("carrier", "airport", "period", (F.col("own") - F.col("national")).alias("gap")).groupBy("carrier", "airport").applyInPandas(
        cut, "carrier string, airport string, first_period long, last_period long, months int, gap_pp double"
    )
    return found.withColumn("gap_pp", round_half_up(F.col("gap_pp")))


# Entry points taking (spark, data folder) -------------------------------------------


def carrier_name_matches(spark: SparkSession, root: str) -> DataFrame:
    """For each carrier name of the delay-cause feed, the most similar airline of the flight-status feed.

    One row for each name that has a match: both codes and names, their
    similarity from 0 to 1, and the airline's records. Join the feeds on it.
    """
    carriers = read_table(spark, root, "delay_stats", ["carrier", "carrier_name"]).where("carrier_name is not null").distinct()
    records = distinct_records(read_table(spark, root, "flight_status", ["page_id", "pos", "airline_icao", "airline_name"]))
    named = records.where("airline_icao != ''").where(~F.lower("airline_name").isin(*NO_NAMES))
    airlines = stored(named.groupBy("airline_icao", "airline_name").agg(F.count(F.lit(1)).alias("records")), "airlines")
    matches = name_matches(
        carriers.select(F.col("carrier_name").alias("name")), airlines.select(F.col("airline_name").alias("name"))
    ).withColumnsRenamed({"left_name": "carrier_name", "right_name": "airline_name"})
    best = Window.partitionBy("carrier", "carrier_name").orderBy(F.desc("similarity"), F.desc("records"), "airline_icao", "airline_name")
    ranked = carriers.join(matches, "carrier_name").join(airlines, "airline_name").withColumn("place", F.row_number().over(best))
    return ranked.where("place = 1").select("carrier", "carrier_name", "airline_icao", "airline_name", "similarity", "records")


def ontime_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Months in which a carrier's on-time level at an airport shifted lastingly against the national level."""
    return lasting_shifts(delay_star_rows(clean_delay_causes(read_table(spark, root, "delay_stats"))).where("arr_flights > 0"))
