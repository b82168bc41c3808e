"""Integrity checks that a constrained database would enforce, run as jobs before a load.

Parquet tables accept NULL in a NOT NULL column and have no primary or foreign
keys, so the rules of :mod:`lodestar.model` are counted instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.model import Table


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def column_violations(df: DataFrame, table: str, rules: Sequence[tuple[str, str, int | None]]) -> DataFrame:
    """Count rows breaking each (column, rule, limit) rule, in one pass over ``df``.

    ``not_null`` counts NULLs; ``max_length`` counts texts longer than the limit
    in characters (NULL never breaks it). Returns (table_name, column_name, rule, n_bad).
    """
    exprs = []
    for i, (column, rule, limit) in enumerate(rules):
        c = F.col(column)
        bad = c.isNull() if rule == "not_null" else F.length(c) > F.lit(limit)
        exprs.append(F.count_if(F.coalesce(bad, F.lit(False))).alias(f"r{i}"))
    counts = df.agg(*exprs)
    rows = [
        F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
                 F.col(f"r{i}").cast("bigint").alias("n_bad"))
        for i, (column, rule, _) in enumerate(rules)
    ]
    return counts.select(F.explode(F.array(*rows)).alias("v")).select("v.*")


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Values of ``key`` held by more than one row: (table_name, key_column, n_dup_values, n_dup_rows).

    NULLs are ignored; values compare exactly.
    """
    per_value = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    dups = per_value.where(F.col("n") > 1)
    return dups.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_dup_values"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_dup_rows"),
    ).select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "n_dup_values", "n_dup_rows")


def dangling_references(child: DataFrame, table: str, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """NULL and dangling values of one foreign key: (table_name, column_name, n_null, n_orphans).

    Child rows are first counted per key value (a partial aggregation that also
    flattens a hot key), then the distinct values meet the parent's keys. One
    aggregation of the result gives both counts, so the child is scanned once.
    """
    per_value = child.groupBy(F.col(column).alias("_fk")).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.select(F.col(parent_key).alias("_pk")).distinct()
    fk, pk = F.col("_fk"), F.col("_pk")

    def rows(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("_n"))), F.lit(0)).cast("bigint")

    return per_value.join(keys, fk == pk, "left").agg(
        rows(fk.isNull()).alias("n_null"), rows(fk.isNotNull() & pk.isNull()).alias("n_orphans"),
    ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "n_null", "n_orphans")


def model_column_rules(table: Table, lengths: bool = True) -> list[tuple[str, str, int | None]]:
    """The NOT NULL (and, with ``lengths``, maximum-length) rules a table declares, ids excluded."""
    rules: list[tuple[str, str, int | None]] = []
    for c in table.columns:
        if c.name == table.primary_key:
            continue
        if not c.nullable:
            rules.append((c.name, "not_null", None))
        if lengths and c.max_length is not None:
            rules.append((c.name, "max_length", c.max_length))
    return rules


def check_tables(spark: SparkSession, tables: dict[str, DataFrame], model: dict[str, Table],
                 lengths: bool = True) -> dict[str, DataFrame]:
    """Run all three families of checks of ``model`` over ``tables`` (those present).

    ``lengths=False`` leaves out the maximum-length rules, for stores whose text
    columns have no declared length.
    """
    present = [n for n in model if n in tables]
    columns = [column_violations(tables[n], n, model_column_rules(model[n], lengths)) for n in present
               if model_column_rules(model[n], lengths)]
    unique = [duplicate_keys(tables[n], n, k) for n in present for k in (model[n].primary_key, *model[n].unique)]
    refs = [
        dangling_references(tables[n], n, col, tables[p], model[p].primary_key)
        for n in present for col, p in model[n].references.items() if p in tables
    ]
    return {
        "columns": _union(columns) if columns else spark.createDataFrame([], "table_name string, column_name string, rule string, n_bad bigint"),
        "unique": _union(unique) if unique else spark.createDataFrame([], "table_name string, key_column string, n_dup_values bigint, n_dup_rows bigint"),
        "references": _union(refs) if refs else spark.createDataFrame([], "table_name string, column_name string, n_null bigint, n_orphans bigint"),
    }


def refused_rows(tables: dict[str, DataFrame], model: dict[str, Table]) -> DataFrame:
    """For every column with a rule, the rows that break one: (table_name, column_name, n_refused).

    A row is refused for a NULL where none may be, a text that is too long, a key that
    another row has too, or a reference without target; NULL references pass.
    """
    found = []
    for name, table in model.items():
        rules = [(table.primary_key, "not_null", None), *model_column_rules(table)]
        counts = [column_violations(tables[name], name, rules).withColumnRenamed("n_bad", "n")]
        counts += [duplicate_keys(tables[name], name, key).select("table_name", F.col("key_column").alias("column_name"), F.col("n_dup_rows").alias("n"))
                   for key in (table.primary_key, *table.unique)]
        counts += [dangling_references(tables[name], name, column, tables[parent], model[parent].primary_key)
                   .withColumnRenamed("n_orphans", "n") for column, parent in table.references.items()]
        found += [c.select("table_name", "column_name", "n") for c in counts]
    return _union(found).groupBy("table_name", "column_name").agg(F.sum("n").alias("n_refused"))


def failures(checks: dict[str, DataFrame]) -> list[str]:
    """Human-readable list of broken rules (collects only the rows that report a violation)."""
    out = [f"{r.table_name}.{r.column_name}: {r.rule} broken by {r.n_bad} rows"
           for r in checks["columns"].where("n_bad > 0").collect()]
    out += [f"{r.table_name}.{r.key_column}: {r.n_dup_values} repeated values"
            for r in checks["unique"].where("n_dup_values > 0").collect()]
    out += [f"{r.table_name}.{r.column_name}: {r.n_orphans} dangling references"
            for r in checks["references"].where("n_orphans > 0").collect()]
    return out
