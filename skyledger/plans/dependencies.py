"""Columns that follow from other columns, and the rows that break the rule."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.session import stored
from skyledger.sources.tables import read_table

#: Columns that say what a row is about; measures and times of observation are left out.
DESCRIBING = {
    "delay_stats": ("year", "month", "carrier", "carrier_name", "airport", "airport_name"),
    "flight_status": (
        "flight_date", "flight_icao", "airline_icao", "airline_name",
        "departure_icao", "departure_airport", "arrival_icao", "arrival_airport",
    ),
}
MOST_VIOLATIONS = 0.02
PARTS = 8  # one in so many determinants is looked at first
Dependency = tuple[tuple[str, ...], str]


def _violations(coded: DataFrame, wanted: list[Dependency], parts: int = 1) -> dict[Dependency, int]:
    """For each ``(determinant, dependent)``, the fewest rows without which it would hold.

    Of the rows with equal determinants, those with another value than the most
    frequent one are in the way. Rows are added up for each set of columns apart,
    so a set with few values leaves every task as few rows.

    With ``parts``, only one in so many determinants counts, each with all its
    rows: the whole table has at least as many violations.
    """
    if not wanted:
        return {}
    counts = []
    for i, (left, right) in enumerate(wanted):
        counted = coded.where(F.pmod(F.xxhash64(*left), F.lit(parts)) == 0) if left and parts > 1 else coded
        # In the order of the table: all rules between the same columns share one count.
        together = [c for c in coded.columns if c in (*left, right)]
        values = counted.groupBy(*together).agg(F.sum("rows").alias("rows"))
        groups = values.groupBy(*left).agg((F.sum("rows") - F.max("rows")).alias("rows"))
        counts.append(groups.agg(F.sum("rows").alias("rows")).select(F.lit(i).alias("wanted"), "rows"))
    return {wanted[r["wanted"]]: r["rows"] or 0 for r in reduce(DataFrame.unionByName, counts).collect()}


def dependencies(rows: DataFrame, columns: tuple[str, ...], most: float = MOST_VIOLATIONS) -> DataFrame:
    """Rows ``(determinant, dependent, rows, violating_rows)``: all minimal dependencies between ``columns``.

    A dependency holds if at most the share ``most`` of the rows violates it,
    and is minimal if it holds with none of its determining columns left out. A
    column that hardly changes depends on no column at all. Null is a value like
    any other; values are compared by 64-bit hashes. An empty table has none.

    Determinants grow by one column at a time, and those that already determine
    a column are not extended for it. More columns never violate more rows: if
    all columns left together do not determine a column, no few of them are
    tried. Equal rows are added up once, before. Most rules are broken so often
    that a part of their determinants shows it; all others are counted in full.
    """
    spark = rows.sparkSession
    codes = [F.xxhash64(c).alias(c) for c in columns]
    coded = stored(rows.select(*codes).groupBy(*columns).agg(F.count(F.lit(1)).alias("rows")), "codes")
    total = coded.agg(F.sum("rows")).first()[0] or 0
    found: dict[Dependency, int] = {}

    def holding(wanted: list[Dependency]) -> dict[Dependency, int]:
        open_yet = [d for d, n in _violations(coded, wanted, PARTS).items() if n <= most * total]
        return {d: n for d, n in _violations(coded, open_yet).items() if n <= most * total}

    undecided = list(columns) if total else []
    for size in range(len(columns)):
        if size == 2:
            together = [(tuple(c for c in columns if c != right and ((c,), right) not in found), right) for right in undecided]
            undecided = [right for _, right in holding(together)]
        found |= holding([
            (left, right)
            for left in combinations(columns, size)
            for right in undecided
            if right not in left and not any(right == known and set(less) <= set(left) for less, known in found)
        ])
    return spark.createDataFrame(
        [(list(left), right, total, n) for (left, right), n in sorted(found.items())],
        "determinant array<string>, dependent string, rows long, violating_rows long",
    )


def column_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Which describing columns of both landed feeds follow from others, and how many rows break each rule.

    Tells which columns belong in a dimension of their own, and where names and
    codes contradict each other.
    """
    history, status = (
        dependencies(read_table(spark, root, table, list(columns)), columns).select(F.lit(table).alias("table_name"), "*")
        for table, columns in DESCRIBING.items()
    )
    return history.unionByName(status)
