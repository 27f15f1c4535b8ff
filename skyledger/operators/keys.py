"""Dense surrogate keys without funnelling rows through one task.

``dense_index`` numbers rows ``1..N`` in a total order. A global
``row_number()`` window would move every row into a single partition; instead
the rows are range-partitioned and sorted on the order columns, the row count of
each partition is prefix-summed (one number per partition, as ``zipWithIndex``
does), and each row's key is its partition's offset plus its position inside the
partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.session import ensure_checkpoint_dir

_PARTITION = "__part"
_ROW_ID = "__row_id"
_OFFSET = "__offset"
_ID_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def dense_index(df: DataFrame, order: Sequence[str | Column], key: str) -> DataFrame:
    """Add ``key`` = 1..N in ascending ``order`` (nulls first); order values must be unique.

    The range-partitioned rows are checkpointed to the session's reliable
    checkpoint folder first, so the partition assignment that the counts and
    the row positions are taken from is fixed, even if executors are lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    # Persisted first so that writing the checkpoint does not recompute the rows.
    ordered.persist(StorageLevel.MEMORY_AND_DISK)
    frozen = ordered.checkpoint(eager=True)
    ordered.unpersist()
    numbered = frozen.withColumn(_PARTITION, F.spark_partition_id()).withColumn(
        _ROW_ID, F.monotonically_increasing_id()
    )
    # One count per partition (a bound of its own: the partition count) comes
    # back to the driver, is prefix-summed there and broadcast as offsets.
    sizes = dict(numbered.groupBy(_PARTITION).agg(F.count(F.lit(1))).collect())
    running, rows = 0, []
    for part in range(frozen.rdd.getNumPartitions()):
        rows.append((part, running))
        running += sizes.get(part, 0)
    offsets = df.sparkSession.createDataFrame(rows, f"{_PARTITION} int, {_OFFSET} long")
    local = F.col(_ROW_ID) - F.shiftleft(F.col(_PARTITION).cast("long"), _ID_BITS)
    return (
        numbered.join(F.broadcast(offsets), _PARTITION)
        .withColumn(key, (F.col(_OFFSET) + local + F.lit(1)).cast("long"))
        .drop(_PARTITION, _ROW_ID, _OFFSET)
    )
