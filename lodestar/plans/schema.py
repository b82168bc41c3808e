"""Create the empty tables of a model with their rules, and check a built star against them.

The rules are stored with the tables in the catalog. Everything reported here is read
back from there, so it also holds for tables that somebody else created or altered.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lodestar.model import NORMALISED, STAR, Table
from lodestar.operators.checks import refused_rows
from lodestar.plans.star import build_star
from lodestar.session import new_work_dir
from lodestar.sources.tables import read_snapshot
from lodestar.sources.warehouse import create_tables, declared_tables

COLUMNS = (
    "table_name string, position int, column_name string, data_type string, is_key boolean, nullable boolean, "
    "max_length int, refers_to string"
)


def declared_columns(spark: SparkSession, model: dict[str, Table]) -> DataFrame:
    """One row per column of the tables with its rules."""
    def target(table: Table, column: str) -> str | None:
        parent = table.references.get(column)
        return parent and f"{parent}.{model[parent].primary_key}"

    rows = [
        (name, position, c.name, c.dtype.simpleString(), c.name == table.primary_key, c.nullable, c.max_length, target(table, c.name))
        for name, table in model.items() for position, c in enumerate(table.columns, start=1)
    ]
    return spark.createDataFrame(rows, COLUMNS)


def recreate(spark: SparkSession, model: dict[str, Table], database: str | None, kind: str) -> dict[str, Table]:
    """Drop and create the model's tables; returns them as the catalog describes them."""
    db = database or f"{kind}_{uuid.uuid4().hex[:10]}"
    create_tables(spark, model, db, new_work_dir(spark, db))
    return declared_tables(spark, db, model)


def create_warehouse_schema(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Recreate the nine empty tables of the normalised model in a database and list their columns and rules."""
    return declared_columns(spark, recreate(spark, NORMALISED, database, "normalised"))


def create_star_schema(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Recreate the seven empty star tables and count the rows of the snapshot's star that their rules would refuse.

    The created tables stay empty.
    """
    model = recreate(spark, STAR, database, "star")
    refused = refused_rows(build_star(read_snapshot(spark, source_dir)), model)
    columns = declared_columns(spark, model)
    return columns.join(refused, ["table_name", "column_name"], "left").fillna(0, ["n_refused"]).select(*columns.columns, "n_refused")
