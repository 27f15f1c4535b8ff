"""Reading the landed Parquet tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    columns: Sequence[str] | None = None,
    spread: bool = False,
) -> DataFrame:
    """Read table ``name`` under ``root``; ``columns`` prunes the scan.

    With ``spread``, a scan that yields fewer partitions than the cluster's
    default parallelism (a few large row groups, typical of small daily files)
    is redistributed round-robin, so CPU-heavy row work such as JSON parsing
    uses every core. Large inputs already scan as many partitions and are left
    alone.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(root, name))
    if columns:
        df = df.select(*columns)
    return spread_out(df) if spread else df


def spread_out(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when it has fewer partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
