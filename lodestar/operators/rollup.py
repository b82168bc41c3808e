"""Hierarchical roll-ups: totals at every level of a dimension hierarchy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rollup_levels(
    df: DataFrame,
    hierarchy: Sequence[str],
    level_names: Sequence[str],
    measures: Sequence[Column],
) -> DataFrame:
    """Aggregate ``measures`` at each prefix of ``hierarchy`` (top first), plus a grand total.

    ``level_names`` names the levels from the finest to the total, one more than
    the hierarchy's length. The level comes from ``grouping_id()``, so a NULL
    label stays a group of its own and is never mistaken for a subtotal.
    Callers should pre-aggregate to the finest grain first: the roll-up then
    expands a small table, not the fact.
    """
    depth = len(hierarchy)
    if len(level_names) != depth + 1:
        raise ValueError("level_names needs one name per hierarchy column plus the total")
    gid = F.col("_gid")
    # grouping_id has a 1 bit for every column rolled away; the rolled-away columns are a suffix.
    level = F.lit(level_names[-1])
    for kept in range(depth, 0, -1):
        mask = (1 << (depth - kept)) - 1
        level = F.when(gid == F.lit(mask), F.lit(level_names[depth - kept])).otherwise(level)
    rolled = df.rollup(*hierarchy).agg(*measures, F.grouping_id(*hierarchy).alias("_gid"))
    return rolled.withColumn("level", level).drop("_gid")
