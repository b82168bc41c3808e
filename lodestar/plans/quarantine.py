"""Load the operational snapshot under its declared rules and set refused rows aside.

Every table becomes one folder of Parquet files, parted by what happened to its rows:
``outcome=loaded`` holds the rows that keep all rules, each other part the refused rows,
complete, under their reason. A refused row takes its children with it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.model import NORMALISED, Table, load_order
from lodestar.operators.checks import model_column_rules
from lodestar.session import new_work_dir
from lodestar.sources.tables import SNAPSHOT_TABLES, read_snapshot
from lodestar.sources.warehouse import table_location

LOADED = "loaded"
#: What can happen to a row; the first that applies decides.
OUTCOMES = ("null", "too_long", "no_parent", "repeated", LOADED)


def judge_rows(rows: DataFrame, table: Table, loaded: dict[str, DataFrame]) -> DataFrame:
    """Add ``outcome`` to every row of a table whose parents are in ``loaded``.

    NULL references pass. Of several rows with the same unique value, the one with the
    smallest key stays; rows refused for another reason don't count there.
    """
    rules = model_column_rules(table)
    empty = [F.col(c).isNull() for c, rule, _ in rules if rule == "not_null"]
    long = [F.coalesce(F.length(c) > limit, F.lit(False)) for c, rule, limit in rules if rule == "max_length"]
    orphan = F.lit(False)
    judged = rows
    for column, parent in table.references.items():
        keys = loaded[parent].select(F.col(NORMALISED[parent].primary_key).alias(f"_{column}")).distinct()
        judged = judged.join(keys, F.col(column) == F.col(f"_{column}"), "left")
        orphan |= F.col(column).isNotNull() & F.col(f"_{column}").isNull()
    anything = lambda conditions: reduce(lambda a, b: a | b, conditions, F.lit(False))
    refused = F.when(anything(empty), "null").when(anything(long), "too_long").when(orphan, "no_parent")
    judged = judged.select(*rows.columns, refused.alias("outcome"))
    for column in table.unique:
        first = judged.where("outcome is null").groupBy(F.col(column).alias("_value")).agg(F.min(table.primary_key).alias("_first"))
        judged = judged.join(first, F.col(column) == F.col("_value"), "left")
        repeated = F.when(F.col(table.primary_key) > F.col("_first"), "repeated")
        judged = judged.select(*rows.columns, F.coalesce("outcome", repeated).alias("outcome"))
    return judged.fillna(LOADED, "outcome")


def load_judged(tables: dict[str, DataFrame], target: str) -> dict[str, DataFrame]:
    """Write every table of the order model with the outcome of its rows, parents first; returns them as written.

    Each table is written once, and its children are judged by what was written.
    """
    written: dict[str, DataFrame] = {}
    for name in load_order(NORMALISED):
        loaded = {parent: written[parent].where(F.col("outcome") == LOADED) for parent in NORMALISED[name].parents}
        judged = judge_rows(tables[name], NORMALISED[name], loaded)
        path = table_location(target, name)
        judged.write.partitionBy("outcome").parquet(path)
        written[name] = judged.sparkSession.read.schema(judged.schema).parquet(path)
    return written


def load_with_quarantine(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Load the snapshot into a new folder and count the rows of each table by outcome, zeros included."""
    written = load_judged(read_snapshot(spark, source_dir), target or new_work_dir(spark, "quarantine"))
    counts = []
    for name, rows in written.items():
        n = rows.agg(*[F.count_if(F.col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES])
        counts.append(n.unpivot([], list(OUTCOMES), "outcome", "n_rows").select(F.lit(SNAPSHOT_TABLES[name]).alias("table_name"), "outcome", "n_rows"))
    return reduce(DataFrame.union, counts)
