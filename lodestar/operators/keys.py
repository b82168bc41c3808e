"""Surrogate keys, first-row-per-key selection and conformed survivors.

Dense keys 1..n in a total order are the warehouse's basic need. A global
``row_number()`` window would run in one task, so :func:`dense_keys` sorts by
range, materialises the sorted partitions once, counts each partition and adds
the partition's offset to the row's position inside it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.session import shared_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def dense_keys(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str,
    bounded: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Add column ``name`` numbering the rows 1..n in ``order`` (a bigint).

    ``order`` must be a total order (end it with a unique column) so the keys do
    not depend on partitioning. The rows are range-partitioned on ``order``,
    sorted inside each partition and checkpointed to the shared folder, so the
    range bounds cannot move between the counting pass and the numbering pass.
    Each partition's offset is the count of all earlier partitions; only those
    per-partition counts (one number per partition) reach the driver.

    ``bounded=True`` is for inputs whose size is fixed by construction (a code
    table, a calendar); they use a plain window in a single task.

    ``partitions`` sets the number of range partitions; by default Spark's
    ``spark.sql.shuffle.partitions`` applies and adaptive execution merges
    small ones. Size it so one partition fits a task's memory comfortably.
    """
    sort_cols = _cols(order)
    if bounded:
        return df.withColumn(name, F.row_number().over(Window.orderBy(*sort_cols)).cast("bigint"))

    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(partitions, *sort_cols) if partitions else df.repartitionByRange(*sort_cols)
    staged = ranged.sortWithinPartitions(*sort_cols).checkpoint(eager=True)
    position = F.monotonically_increasing_id()
    partition = F.shiftright(position, _POSITION_BITS)
    counts = dict(
        staged.groupBy(partition.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, running = [], 0
    for p in range(max(counts) + 1 if counts else 0):
        offsets.append(running)
        running += counts.get(p, 0)
    if not offsets:
        return staged.withColumn(name, F.lit(None).cast("bigint"))
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), (partition + 1).cast("int"))
    within = position.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return staged.withColumn(name, offset + within + 1)


def first_seen_keys(
    df: DataFrame,
    keys: Sequence[str],
    seen_at: str,
    name: str = "id",
    bounded: bool = False,
) -> DataFrame:
    """Distinct ``keys`` numbered 1..n by the smallest ``seen_at`` value carrying each.

    The distinct step is a partial (map-side) aggregation, so a key that fills a
    third of the input costs one row per partition, not a hot task.
    """
    first = df.groupBy(*keys).agg(F.min(seen_at).alias("_first_seen"))
    keyed = dense_keys(first, ["_first_seen", *keys], name, bounded=bounded)
    return keyed.drop("_first_seen")


def first_row_per_key(df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str]) -> DataFrame:
    """For each key, ``columns`` taken from the row with the smallest ``order`` value.

    Uses ``min(struct(order, ...))`` in a grouped aggregation rather than a
    ``row_number`` window: it combines map-side, so skewed keys stay cheap, and
    ties on ``order`` resolve by the remaining columns, deterministically.
    """
    first = F.min(F.struct(F.col(order).alias(order), *[F.col(c) for c in columns])).alias("_first")
    return df.groupBy(*keys).agg(first).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in [order, *columns]])


def rank_within(df: DataFrame, groups: Sequence[str], order: Sequence[Column | str], name: str) -> DataFrame:
    """Rank rows 1..n inside each group in ``order``, without one task per group.

    One global dense numbering by (groups, order) is shifted by each group's
    first number, so a large group is spread over many range partitions.
    """
    keyed = dense_keys(df, [*[F.col(g).asc_nulls_first() for g in groups], *_cols(order)], "_global")
    renamed = [F.col(g).alias(f"_group{i}") for i, g in enumerate(groups)]
    starts = keyed.groupBy(*renamed).agg(F.min("_global").alias("_start"))
    cond = [keyed[g].eqNullSafe(starts[f"_group{i}"]) for i, g in enumerate(groups)]
    joined = keyed.join(starts, cond).select(*[keyed[c] for c in keyed.columns], starts["_start"])
    return joined.withColumn(name, F.col("_global") - F.col("_start") + 1).drop("_global", "_start")


def survivors(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Map every row to the smallest ``id_col`` among rows with equal ``keys`` (NULL equals NULL).

    Returns ``id_col``, ``survivor_id`` and ``group_size``. The group step is a
    partial aggregation followed by a join on the group key.
    """
    renamed = [F.col(k).alias(f"_group{i}") for i, k in enumerate(keys)]
    groups = df.groupBy(*renamed).agg(F.min(id_col).alias("survivor_id"), F.count(F.lit(1)).alias("group_size"))
    cond = [df[k].eqNullSafe(groups[f"_group{i}"]) for i, k in enumerate(keys)]
    return df.join(groups, cond).select(df[id_col], groups["survivor_id"], groups["group_size"])
