"""Versions of a set of warehouse tables that become visible all at once.

A load writes new files only, into folders of its own, and then publishes a version: one
row that lists the folders of every table. Readers take the newest row, so they see
either all of a load or nothing of it, and what a stopped load left behind is never read.
Tables that only grow keep their folders and get one more, so loading a few lines never
rewrites a fact table. Two loads of one target must not run at the same time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession

from lodestar.sources.warehouse import path_exists

_KINDS = "number int, load_ts timestamp, tables map<string, array<string>>"


def versions(spark: SparkSession, target: str) -> list[Row]:
    """All published versions of a target, oldest first: number, load_ts and the folders of each table."""
    place = f"{target.rstrip('/')}/versions"
    return spark.read.schema(_KINDS).parquet(place).orderBy("number").collect() if path_exists(spark, place) else []


def read_version(spark: SparkSession, target: str, version: Row) -> dict[str, DataFrame]:
    """The tables of a version."""
    root = target.rstrip("/")
    return {name: spark.read.parquet(*[f"{root}/{folder}" for folder in folders]) for name, folders in version["tables"].items()}


def publish(spark: SparkSession, target: str, load_ts: dt.datetime, tables: dict[str, list[str]]) -> None:
    """Make the tables in these folders, named from the target on, its newest version."""
    number = max((v["number"] for v in versions(spark, target)), default=0) + 1
    row = spark.createDataFrame([(number, load_ts, tables)], _KINDS)
    # One row is one file, which Spark moves into place only when it is complete.
    row.coalesce(1).write.mode("append").parquet(f"{target.rstrip('/')}/versions")
