"""Fair comparisons: what is left of a difference after chance, airports and months are allowed for."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.percent import percent
from skyledger.operators.cleaning import clean_delay_causes
from skyledger.plans.delay_star import delay_star_rows
from skyledger.session import stored
from skyledger.sources.tables import read_table

# Chance ---------------------------------------------------------------------------------

GRID = 25
LEAST_GAIN = 1e-6  # of log-likelihood; smaller ones may come from rounding
SHIFT = 8


def _log_rising(x: np.ndarray, count: np.ndarray, scale: np.ndarray | float) -> np.ndarray:
    """log(gamma(x + count) / gamma(x)) - count * log(scale), by Stirling's series ``SHIFT`` steps further up.

    Large counts and a large ``x`` cancel before they are rounded.
    """
    y = x + SHIFT
    top = y + count
    steps = np.ones(np.broadcast_shapes(np.shape(x), np.shape(count)))
    for i in range(SHIFT):
        steps *= (x + i) / (x + count + i)
    series = (1 / top - 1 / y) / 12 - (1 / top**3 - 1 / y**3) / 360
    return (y - 0.5) * np.log1p(count / y) + count * (np.log(top / scale) - 1) + series + np.log(steps)


def _gains(joint: float, odds: np.ndarray, total: np.ndarray):
    """Log-likelihood of a task's groups under each pair of odds and size, less that under one chance for all."""
    a, b = total * odds / (1 + odds), total / (1 + odds)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = np.zeros(len(total))
        for batch in batches:
            for start in range(0, len(batch), 1024):
                n, k = (batch[name].slice(start, 1024).to_numpy()[:, None] for name in ("n", "k"))
                gain += (
                    _log_rising(a, k, total * joint)
                    + _log_rising(b, n - k, total * (1 - joint))
                    - _log_rising(total, n, total)
                ).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(gain)], ["cell", "gain"])

    return weigh


def fit_beta(counts: DataFrame) -> tuple[float, float] | None:
    """The beta distribution ``(a, b)`` under which the groups of ``counts(n, k)`` are most likely.

    A group's ``k`` of ``n`` trials succeed with a chance of its own, drawn from
    that distribution. None if all groups may share one chance: then the
    likelihood keeps growing with a + b.

    Every step weighs a grid of means and sizes in one job, and the next grid is
    a sixth as wide around the best of them, so no start has to be guessed.
    """
    counts = counts.where("n > 0")
    n, k = counts.agg(F.sum("n"), F.sum("k")).first()
    if not n or not 0 < k < n:
        return None
    joint = k / n
    logit, size, reach_logit, reach_size = math.log(joint / (1 - joint)), 10.0, 12.0, 20.0
    while True:
        step_logit, step_size = 2 * reach_logit / (GRID - 1), 2 * reach_size / (GRID - 1)
        logits = np.repeat(logit - reach_logit + step_logit * np.arange(GRID), GRID)
        sizes = np.tile(size - reach_size + step_size * np.arange(GRID), GRID)
        weighed = counts.select("n", "k").mapInArrow(_gains(joint, np.exp(logits), np.exp(sizes)), "cell int, gain double")
        best = weighed.groupBy("cell").agg(F.sum("gain").alias("gain")).orderBy(F.desc("gain"), "cell").first()
        logit, size = float(logits[best["cell"]]), float(sizes[best["cell"]])
        reach_logit, reach_size = 2 * step_logit, 2 * step_size
        if max(reach_logit, reach_size) < 1e-5:
            break
    if best["gain"] <= LEAST_GAIN:
        return None
    share = 1 / (1 + math.exp(-logit))
    return math.exp(size) * share, math.exp(size) * (1 - share)


def fair_airports(rows: DataFrame) -> DataFrame:
    """Airports by the on-time percentage to expect of them, given how much airports differ at all.

    The fewer flights an airport has, the closer it moves to the others.
    Airports whose late flights are below 0 or above all flights are left out.
    """
    summed = rows.groupBy("airport").agg(F.sum("arr_flights").alias("n"), F.sum("arr_del15").alias("k"))
    airports = stored(summed.where("k between 0 and n"), "airports")
    prior = fit_beta(airports)
    ontime = F.col("n") - F.col("k")
    if prior:
        late, punctual = prior
        fair = percent(ontime + punctual, F.col("n") + (late + punctual))
    else:
        joint = airports.agg(percent(F.sum(ontime), F.sum("n"))).first()[0]
        fair = F.lit(joint).cast("double")
    # One row per airport: a small, bounded set to rank.
    return airports.select(
        "airport", F.col("n").alias("flights"), percent(ontime, F.col("n")).alias("ontime_per"), fair.alias("fair_ontime_per")
    ).withColumn("fair_rank", F.rank().over(Window.orderBy(F.desc("fair_ontime_per"))).cast("int"))


# Airports and months ----------------------------------------------------------------------

RIDGE = 100.0


def _without_airports(levels: int, ridge: float):
    """What the airports take from the equations of the other levels, added up in each task.

    An airport's own effect follows from the others', so it is eliminated where
    its row is, and only sums over levels leave the task.
    """

    def eliminate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken = np.zeros((levels, levels + 1))
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                at, weights = part["level"], part["weight"]
                rows = np.repeat(np.arange(len(part)), at.value_lengths().to_numpy())
                held = np.zeros((len(part), levels + 1))
                held[rows, at.flatten().to_numpy()] = weights.flatten().to_numpy()
                held[:, levels] = part["gap"].to_numpy()
                taken += (held[:, :levels] / (part["total"].to_numpy() + ridge)[:, None]).T @ held
        i, j = np.nonzero(taken)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(-taken[i, j])], ["i", "j", "value"])

    return eliminate


def carrier_effects(cells: DataFrame, ridge: float = RIDGE) -> DataFrame:
    """Rows ``(carrier, effect)``: what a carrier adds to ``gap`` wherever and whenever it flies.

    ``cells(carrier, airport, period, n, gap)`` has one row for each
    combination. Carriers, airports and periods get one number each, so that the
    squared rest, weighted by ``n``, is least together with ``ridge`` times the
    squares of these numbers.

    The equations that are solved on the driver have one unknown per carrier and
    period; their number does not depend on the rows or the airports.
    """
    spark = cells.sparkSession
    carriers = [r[0] for r in cells.select("carrier").distinct().orderBy("carrier").collect()]
    periods = [r[0] for r in cells.select("period").distinct().orderBy("period").collect()]
    levels = len(carriers) + len(periods)
    if not levels:
        return spark.createDataFrame([], "carrier string, effect double")
    c = spark.createDataFrame(list(zip(carriers, range(levels), strict=False)), "carrier string, c int")
    p = spark.createDataFrame([(x, len(carriers) + i) for i, x in enumerate(periods)], "period long, p int")
    coded = cells.join(F.broadcast(c), "carrier").join(F.broadcast(p), "period")

    pull = F.col("n") * F.col("gap")
    either = F.explode(F.array("c", "p")).alias("level")
    each = coded.select("airport", either, "n", pull.alias("pull"))
    at_airport = each.groupBy("airport", "level").agg(F.sum("n").alias("weight"))
    whole = coded.groupBy("airport").agg(F.sum("n").alias("total"), F.sum(pull).alias("gap"))
    listed = at_airport.groupBy("airport").agg(F.collect_list(F.struct("level", "weight")).alias("held")).join(whole, "airport")
    eliminated = listed.select("held.level", "held.weight", "total", "gap").mapInArrow(
        _without_airports(levels, ridge), "i long, j long, value double"
    )
    own = each.groupBy("level").agg(F.sum("n").alias("n"), F.sum("pull").alias("pull"))
    together = coded.groupBy("c", "p").agg(F.sum("n").alias("n"))
    terms = (
        eliminated.unionByName(own.select(F.col("level").alias("i"), F.col("level").alias("j"), F.col("n").alias("value")))
        .unionByName(own.select(F.col("level").alias("i"), F.lit(levels).alias("j"), F.col("pull").alias("value")))
        .unionByName(together.select(F.col("c").alias("i"), F.col("p").alias("j"), F.col("n").alias("value")))
        .unionByName(together.select(F.col("p").alias("i"), F.col("c").alias("j"), F.col("n").alias("value")))
    )
    sums = terms.groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    system = np.zeros((levels, levels + 1))
    system[sums["i"], sums["j"]] = sums["value"]
    effects = np.linalg.solve(system[:, :levels] + ridge * np.eye(levels), system[:, levels])
    return spark.createDataFrame(list(zip(carriers, effects[: len(carriers)].tolist(), strict=True)), "carrier string, effect double")


def adjusted_carriers(rows: DataFrame) -> DataFrame:
    """Carriers by their on-time percentage as if all served the same airports in the same months."""
    ontime = percent(F.sum("arr_flights") - F.sum("arr_del15"), F.sum("arr_flights"))
    period = (F.col("year") * 100 + F.col("month")).alias("period")
    cells = stored(
        rows.groupBy("carrier", "airport", period).agg(
            F.sum("arr_flights").alias("arr_flights"), F.sum("arr_del15").alias("arr_del15")
        ),
        "cells",
    )
    level = cells.agg(ontime).first()[0]
    own = percent(F.col("arr_flights") - F.col("arr_del15"), F.col("arr_flights"))
    effects = carrier_effects(
        cells.select("carrier", "airport", "period", F.col("arr_flights").alias("n"), (own - F.lit(level)).alias("gap"))
    )
    # One row per carrier from here on: a small, bounded set to rank.
    plain = cells.groupBy("carrier").agg(F.sum("arr_flights").alias("flights"), ontime.alias("ontime_per")).join(effects, "carrier")
    everyone = Window.partitionBy()
    mean = F.sum(F.col("flights") * F.col("effect")).over(everyone) / F.sum("flights").over(everyone)
    return plain.select(
        "carrier", "flights", "ontime_per", (F.lit(level) + F.col("effect") - mean).alias("adjusted_ontime_per")
    ).withColumn("adjusted_rank", F.rank().over(Window.orderBy(F.desc("adjusted_ontime_per"))).cast("int"))


# Entry points taking (spark, data folder) -------------------------------------------


def _flown(spark: SparkSession, root: str) -> DataFrame:
    return delay_star_rows(clean_delay_causes(read_table(spark, root, "delay_stats"))).where("arr_flights > 0")


def fair_airport_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Airports ranked so that small ones no longer lead or trail only by chance."""
    return fair_airports(_flown(spark, root))


def carrier_adjusted_ontime(spark: SparkSession, root: str) -> DataFrame:
    """Carriers ranked after allowing for the airports they serve and the months they fly."""
    return adjusted_carriers(_flown(spark, root))
