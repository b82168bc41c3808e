"""Loading a built star (or normalised model) into a warehouse folder of Parquet tables.

A load writes parents before children. A full refresh first clears the fact,
so no fact row ever points at a replaced dimension, then replaces the
dimensions and finally the fact; rerunning it, or rerunning after a stop
part-way, ends with the same contents as one clean run.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.model import Column, Table, load_order


def table_location(target: str, table: str) -> str:
    return f"{target.rstrip('/')}/{table}"


def write_if_any(df: DataFrame, path: str, mode: str = "overwrite") -> bool:
    """Write ``df`` only when it has at least one row; an empty input leaves the target untouched."""
    if df.isEmpty():
        return False
    df.write.mode(mode).parquet(path)
    return True


def path_exists(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def load_tables(spark: SparkSession, tables: dict[str, DataFrame], model: dict[str, Table], target: str,
                mode: str = "overwrite") -> DataFrame:
    """Load the tables present in ``tables``, parents first, and report rows held afterwards.

    Empty inputs are reported with 0 and create no table. In ``overwrite`` mode
    a table that is in the target already is emptied when its input is empty, so
    nothing of an earlier load stays. Existing children of the tables being replaced
    are cleared first, so a stop part-way never leaves them pointing at replaced parents.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    order = [n for n in load_order(model) if n in tables]

    def clear(name: str) -> None:
        location = table_location(target, name)
        if mode == "overwrite" and path_exists(spark, location):
            spark.createDataFrame([], model[name].schema).write.mode("overwrite").parquet(location)

    for name in reversed(order):
        if model[name].references:
            clear(name)
    written = {}
    for name in order:
        written[name] = write_if_any(tables[name], table_location(target, name), mode)
        if not written[name]:
            clear(name)
    counts = [
        (name, spark.read.parquet(table_location(target, name)).count() if written[name] else 0)
        for name in order
    ]
    return spark.createDataFrame(counts, "table_name string, n_rows_loaded bigint")


def save_as_tables(tables: dict[str, DataFrame], model: dict[str, Table], database: str) -> None:
    """Save each table into a catalog database, parents first, replacing what is there."""
    for name in [n for n in load_order(model) if n in tables]:
        tables[name].write.mode("overwrite").format("parquet").saveAsTable(f"`{database}`.`{name}`")


def inventory(spark: SparkSession, database: str) -> DataFrame:
    """Tables of a catalog database (temporary views excluded) with their current row counts."""
    names = [t.name for t in spark.catalog.listTables(database) if not t.isTemporary]
    if not names:
        return spark.createDataFrame([], "table_name string, n_rows bigint")
    parts = [spark.table(f"`{database}`.`{n}`").agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(n).alias("table_name"), "n_rows") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Prefix of the table properties that hold a table's rules.
_RULE = "rule."


def _rules(table: Table) -> dict[str, str]:
    """A table's keys, references, NOT NULL columns and text lengths as table properties."""
    rules = {"primary_key": table.primary_key, "unique": ",".join(table.unique),
             "not_null": ",".join(c.name for c in table.columns if not c.nullable)}
    rules |= {f"max_length.{c.name}": str(c.max_length) for c in table.columns if c.max_length is not None}
    rules |= {f"references.{column}": parent for column, parent in table.references.items()}
    return {_RULE + key: value for key, value in rules.items()}


def create_tables(spark: SparkSession, model: dict[str, Table], database: str, location: str) -> list[str]:
    """Drop and recreate the empty tables of ``model`` in ``database`` with their declared schemas and rules.

    Children are dropped before parents and created after them. Spark's Parquet
    tables do not enforce NOT NULL, keys or references; they keep them as table
    properties, which :func:`declared_tables` reads for the checks before a load.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    order = load_order(model)
    for name in reversed(order):
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    for name in order:
        columns = ", ".join(f"`{c.name}` {c.dtype.simpleString()}{'' if c.nullable else ' NOT NULL'}" for c in model[name].columns)
        rules = ", ".join(f"'{key}' = '{value}'" for key, value in _rules(model[name]).items())
        spark.sql(f"CREATE TABLE `{database}`.`{name}` ({columns}) USING parquet TBLPROPERTIES ({rules})")
    return order


def declared_tables(spark: SparkSession, database: str, names: Iterable[str]) -> dict[str, Table]:
    """Tables of a database with the columns and rules that the catalog holds for them."""
    found = {}
    for name in names:
        rows = spark.sql(f"SHOW TBLPROPERTIES `{database}`.`{name}`").collect()
        rules = {r["key"].removeprefix(_RULE): r["value"] for r in rows if r["key"].startswith(_RULE)}
        listed = {key: tuple(filter(None, rules.get(key, "").split(","))) for key in ("unique", "not_null")}
        lengths = {key.removeprefix("max_length."): int(value) for key, value in rules.items() if key.startswith("max_length.")}
        columns = tuple(Column(f.name, f.dataType, f.name not in listed["not_null"], lengths.get(f.name))
                        for f in spark.table(f"`{database}`.`{name}`").schema.fields)
        references = {c.name: rules[f"references.{c.name}"] for c in columns if f"references.{c.name}" in rules}
        found[name] = Table(name, columns, rules.get("primary_key", ""), listed["unique"], references)
    return found
