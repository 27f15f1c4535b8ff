"""The delay-cause star: cleaning, five dimensions, the fact, and whole runs.

``run_delay_star`` is the application: read delay rows, clean them once
(persisted and reused by all six outputs), write the dimensions, read them
back, join the fact to the *written* dimensions (so keys always agree), write
the fact, and publish the six tables, dimensions first.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.cleaning import clean_delay_causes, in_delay_star
from skyledger.operators.star import Dimension, attach_key, build_dimension
from skyledger.schemas import DELAY_COLUMNS, DELAY_FACT_COLUMNS
from skyledger.session import database, output_root
from skyledger.sources.catalog import publish_tables, run_folder, write_tables
from skyledger.sources.delay_csv import parse_delay_csv_lines
from skyledger.sources.files import read_csv_lines
from skyledger.sources.snapshots import land_snapshot, read_snapshot
from skyledger.sources.tables import read_table

DIM_TIME = Dimension("dim_timeper_tab", ("year", "month"), "time_key")
DIM_CARRIER = Dimension("carrier_tab_dim", ("carrier", "carrier_name"), "carrier_key")
DIM_AIRPORT = Dimension("airport_tab_dim", ("airport", "airport_name"), "airport_key")
DIM_STATE = Dimension("state_tab_dim", ("state",))
DIM_CITY = Dimension("city_tab_dim", ("city",))
DELAY_DIMENSIONS = (DIM_TIME, DIM_CARRIER, DIM_AIRPORT, DIM_STATE, DIM_CITY)
DELAY_FACT_TABLE = "flight_fact_tab"


def delay_fact(clean: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Join cleaned rows to the five dimensions and keep the 28 fact columns.

    Keys are attached by SQL equality on the natural key (a null never
    matches); state and city act as membership (semi) joins.
    """
    rows = clean
    for dim in DELAY_DIMENSIONS:
        rows = attach_key(rows, dims[dim.name], dim)
    return rows.select(*DELAY_FACT_COLUMNS)


def delay_dimensions(clean: DataFrame) -> dict[str, DataFrame]:
    return {dim.name: build_dimension(clean, dim) for dim in DELAY_DIMENSIONS}


def delay_star_rows(clean: DataFrame) -> DataFrame:
    """The fact's rows with their natural codes, without the key round trip.

    Equal to joining ``flight_fact_tab`` back to its dimensions: a fact row is
    a cleaned row whose label parsed, and its keys point at its own codes.
    """
    return in_delay_star(clean)


def star_rows_from_tables(
    fact: DataFrame, time_dim: DataFrame, carrier_dim: DataFrame, airport_dim: DataFrame
) -> DataFrame:
    """Fact rows with year, month, carrier, carrier_name, airport and airport_name
    recovered from published dimension tables (all small, broadcast)."""
    return (
        fact.join(F.broadcast(time_dim), "time_key")
        .join(F.broadcast(carrier_dim), "carrier_key")
        .join(F.broadcast(airport_dim), "airport_key")
    )


@dataclass(frozen=True)
class StarOutput:
    """Where a star's tables were written, in write (and publish) order."""

    paths: dict[str, str]
    fact_name: str

    def publish_order(self) -> list[tuple[str, str]]:
        names = [n for n in self.paths if n != self.fact_name] + [self.fact_name]
        return [(n, self.paths[n]) for n in names if n in self.paths]


def write_delay_star(spark: SparkSession, raw: DataFrame, out: str) -> StarOutput:
    """Clean ``raw`` delay rows and write the five dimensions and the fact under ``out``."""
    clean = clean_delay_causes(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dim_paths = write_tables(delay_dimensions(clean), out)
        written = {name: spark.read.parquet(path) for name, path in dim_paths.items()}
        fact_paths = write_tables({DELAY_FACT_TABLE: delay_fact(clean, written)}, out)
    finally:
        clean.unpersist()
    return StarOutput(paths={**dim_paths, **fact_paths}, fact_name=DELAY_FACT_TABLE)


def run_delay_star(
    spark: SparkSession,
    input_root: str,
    out: str,
    run_date: dt.date | None = None,
    publish: bool = True,
) -> DataFrame:
    """Whole delay-cause job over the landed history at ``input_root``.

    Writes the six tables to a new folder under ``out``, named for ``run_date``,
    and publishes them in the session's database; returns the written fact. The
    landed history is read whole.
    """
    raw = read_table(spark, input_root, "delay_stats")
    star = write_delay_star(spark, raw, run_folder(out, run_date))
    if publish:
        publish_tables(spark, star.publish_order(), database(spark))
    return spark.read.parquet(star.paths[DELAY_FACT_TABLE])


def land_delay_downloads(spark: SparkSession, lines: DataFrame, snapshot_root: str,
                         quarantine_root: str, run_date: dt.date) -> None:
    """Parse CSV download lines and land them as the snapshot of ``run_date``.

    Rejected lines go to ``quarantine_root`` (partitioned by run date too), so a
    rerun of the same day replaces both.
    """
    parsed = parse_delay_csv_lines(lines)
    land_snapshot(parsed.rows, snapshot_root, run_date)
    land_snapshot(parsed.rejects, quarantine_root, run_date)


def run_delay_daily(
    spark: SparkSession,
    lines_root: str,
    out: str,
    run_date: dt.date,
    publish: bool = True,
    files: bool = False,
) -> DataFrame:
    """Whole run from a download: land the CSV lines as the day's snapshot, read
    that day back (failing when it is absent), build and publish the star.

    ``lines_root`` holds the ``delay_csv_lines`` table, or with ``files`` the
    downloaded CSV files themselves.
    """
    if files:
        lines = read_csv_lines(spark, lines_root)
    else:
        lines = read_table(spark, lines_root, "delay_csv_lines")
    snapshot_root = f"{out}/raw/delay_csv"
    land_delay_downloads(spark, lines, snapshot_root, f"{out}/quarantine/delay_csv", run_date)
    snapshot = read_snapshot(spark, snapshot_root, run_date).select(*DELAY_COLUMNS)
    star = write_delay_star(spark, snapshot, run_folder(f"{out}/star", run_date))
    if publish:
        publish_tables(spark, star.publish_order(), database(spark))
    return spark.read.parquet(star.paths[DELAY_FACT_TABLE])


# Entry points taking (spark, data folder) -------------------------------------------


def delay_clean(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned delay-cause rows of the landed history."""
    return clean_delay_causes(read_table(spark, root, "delay_stats"))


def _dimension(spark: SparkSession, root: str, dim: Dimension) -> DataFrame:
    return build_dimension(delay_clean(spark, root), dim)


def dim_time(spark: SparkSession, root: str) -> DataFrame:
    """Reporting months with keys in (year, month) order."""
    return _dimension(spark, root, DIM_TIME)


def dim_carrier(spark: SparkSession, root: str) -> DataFrame:
    """Carrier code and name pairs with keys in natural order."""
    return _dimension(spark, root, DIM_CARRIER)


def dim_airport(spark: SparkSession, root: str) -> DataFrame:
    """Airport code and parsed name pairs with keys in natural order."""
    return _dimension(spark, root, DIM_AIRPORT)


def dim_state(spark: SparkSession, root: str) -> DataFrame:
    """Distinct states parsed from airport labels."""
    return _dimension(spark, root, DIM_STATE)


def dim_city(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cities parsed from airport labels."""
    return _dimension(spark, root, DIM_CITY)


def delay_star_build(spark: SparkSession, root: str) -> DataFrame:
    """Build, write and publish the delay star from ``root``; returns the fact."""
    out = f"{output_root(spark)}/delay_star"
    return run_delay_star(spark, root, out)


def delay_daily_run(spark: SparkSession, root: str) -> DataFrame:
    """Daily run over the CSV downloads in ``root``, as the download of today in Denver."""
    today = dt.datetime.now(dt.timezone.utc).astimezone(_denver()).date()
    out = f"{output_root(spark)}/delay_daily"
    return run_delay_daily(spark, root, out, today)


def _denver() -> dt.tzinfo:
    from zoneinfo import ZoneInfo

    return ZoneInfo("America/Denver")
