"""A shared builder for star-schema dimensions and their key lookups.

A dimension is declared once (its member columns, key column, key order and
null matching) and built from the cleaned rows it describes. Two key schemes
exist:

* ``natural``: keys follow the ascending order of the member tuple, text
  compared byte-wise, nulls first;
* ``first_seen``: keys follow each member's first appearance, the smallest
  position (e.g. run day, page, position) among the rows holding it.

Two null regimes exist as well: ``null_safe=False`` follows SQL (a null never
matches, so a fact row with a null member column is dropped), ``null_safe=True``
matches null to null so every fact row finds its key.

A dimension that ``grows`` with its fact is joined by shuffling both sides.
Broadcast, all its members would pass through the driver. Each task then hashes
its share of the members, so the far wider fact rows are neither sorted nor spilled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.keys import dense_index

_FIRST = "__first"


@dataclass(frozen=True)
class Dimension:
    name: str
    columns: tuple[str, ...]
    key: str | None = None
    order: str = "natural"  # or "first_seen"
    null_safe: bool = False
    grows: bool = False  # new facts keep bringing new members


def _joinable(members: DataFrame, dim: Dimension) -> DataFrame:
    return members.hint("shuffle_hash") if dim.grows else members


def build_dimension(rows: DataFrame, dim: Dimension, position: Sequence[str] = ()) -> DataFrame:
    """Members of ``dim`` among ``rows``, with their key column when ``dim.key`` is set."""
    cols = list(dim.columns)
    if dim.key is None:
        return rows.select(*cols).distinct()
    if dim.order == "natural":
        members = rows.select(*cols).distinct()
        return dense_index(members, cols, dim.key).select(*cols, dim.key)
    if dim.order == "first_seen":
        if not position:
            raise ValueError(f"{dim.name}: first_seen keys need position columns")
        seen = F.struct(*position) if len(position) > 1 else F.col(position[0])
        members = rows.groupBy(*cols).agg(F.min(seen).alias(_FIRST))
        return dense_index(members, [_FIRST], dim.key).select(*cols, dim.key)
    raise ValueError(f"{dim.name}: unknown key order {dim.order!r}")


def extend_dimension(
    stored: DataFrame, rows: DataFrame, dim: Dimension, position: Sequence[str] = ()
) -> DataFrame:
    """The members among ``rows`` that ``stored`` lacks, keyed on from its greatest key.

    Stored members keep their keys, so append these to them. New members are
    numbered in the dimension's own order; without any, the result is empty.
    """
    known = stored.select(*[F.col(c).alias(f"__s_{c}") for c in dim.columns])
    same = [F.col(c).eqNullSafe(F.col(f"__s_{c}")) for c in dim.columns]
    unseen = rows.join(_joinable(known, dim), same, "left_anti")
    if dim.key is None:
        return unseen.select(*dim.columns).distinct()
    last = stored.agg(F.max(dim.key)).first()[0] or 0
    return build_dimension(unseen, dim, position).withColumn(dim.key, F.col(dim.key) + F.lit(last))


def attach_key(rows: DataFrame, dim_table: DataFrame, dim: Dimension) -> DataFrame:
    """Inner-join ``rows`` to a dimension on its member columns, adding its key.

    With ``null_safe`` the join matches null to null (still a hash join on the
    planner's side). Spark broadcasts a dimension whose files are small, unless it ``grows``.
    """
    prefix = "__d_"
    keep = list(dim.columns) + ([dim.key] if dim.key else [])
    right = dim_table.select(*[F.col(c).alias(prefix + c) for c in keep])
    conds = [
        (rows[c].eqNullSafe(right[prefix + c]) if dim.null_safe else rows[c] == right[prefix + c])
        for c in dim.columns
    ]
    how = "inner" if dim.key else "left_semi"
    joined = rows.join(_joinable(right, dim), conds, how)
    if not dim.key:
        return joined
    return joined.drop(*[prefix + c for c in dim.columns]).withColumnRenamed(prefix + dim.key, dim.key)
