"""Incremental ingestion of order-line extract files into a cleaned, typed line table.

A Structured Streaming query watches a folder (or glob) of extract files. Each
micro-batch is cleaned with the same expressions as the batch jobs and
appended to a Parquet line table. The file source and the file sink both keep
their progress in the checkpoint folder: a restarted query resumes after the
last committed batch, and the sink's commit log makes a batch that was
interrupted mid-write invisible, so every line lands exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lodestar.plans.extract import typed_lines
from lodestar.session import new_work_dir
from lodestar.sources.tables import EXTRACT_SCHEMA, EXTRACT_TABLE, marking_absent_columns, with_filled_columns


def start_ingest(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int = 100,
                 available_now: bool = True) -> StreamingQuery:
    """Start the ingest query from ``source`` files into the Parquet ``table``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps watching for new files every 30 seconds. A file that lacks a
    column stops the query, and nothing of its batch is kept.
    """
    stream = (
        spark.readStream.schema(marking_absent_columns(EXTRACT_SCHEMA))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )
    writer = (
        typed_lines(with_filled_columns(stream)).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", table)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingest_available(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Ingest every file present in ``source`` into ``target``/lines and return the line table.

    Running it again with the same ``target`` resumes from its checkpoint and
    adds only files not yet ingested.
    """
    query = start_ingest(spark, source, f"{target}/lines", f"{target}/_checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(typed_lines_schema(spark)).parquet(f"{target}/lines")


def typed_lines_schema(spark: SparkSession):
    """The schema of the cleaned line table."""
    return typed_lines(spark.createDataFrame([], EXTRACT_SCHEMA)).schema


def stream_extract_ingest(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Ingest the extract files of a source folder as a stream into a cleaned, typed line table."""
    out = target or new_work_dir(spark, "ingest")
    # A brace glob names the stored table whether it is one file or a folder of files;
    # the streaming file source needs a folder or a glob, not a bare file path.
    source = f"{source_dir.rstrip('/')}/{{{EXTRACT_TABLE}.parquet}}"
    return ingest_available(spark, source, out)
