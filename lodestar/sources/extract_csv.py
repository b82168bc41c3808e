"""Reading the raw order-line export as delivered: header CSV files with display-style column names.

Each file has a header line (``Order ID``, ``Ship Mode``, ...) and one line per
order line. Reading them cleans the column names, checks them against the
declared extract columns and casts the numeric columns. ``line_no`` comes from
the export's own ``Line No`` column; an export without one is numbered 1..n in
file order, so every later job can rely on it for "first line wins" rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.functions.text import clean_headers
from lodestar.operators.keys import dense_keys
from lodestar.sources.csv import csv_reader, csv_text
from lodestar.sources.tables import EXTRACT_SCHEMA


def read_extract_csv(spark: SparkSession, path: str) -> DataFrame:
    """The extract files at ``path`` with the declared schema.

    Every field is read as text (nothing is inferred), the header names are
    cleaned (lower case, spaces to underscores) and must be exactly the
    declared columns, ``line_no`` optional; all files must have the same header.
    Without ``line_no``, file order is the order of (file, byte offset of
    the split, position in the split), taken at the scan and turned into dense
    numbers by a distributed sort, so it does not depend on how the files were
    split into tasks.
    """
    header = csv_reader(spark).csv(path).schema
    raw = csv_reader(spark).schema(header).option("enforceSchema", "false").csv(path)
    cleaned = clean_headers(raw).columns
    declared = [f.name for f in EXTRACT_SCHEMA.fields]
    missing, extra = set(declared) - set(cleaned) - {"line_no"}, set(cleaned) - set(declared)
    if missing or extra or len(cleaned) > len(set(cleaned)):
        raise ValueError(f"{path}: header does not match the extract; missing {sorted(missing)}, unexpected {sorted(extra)}")
    texts = [csv_text(name).alias(clean) for name, clean in zip(raw.columns, cleaned)]
    if "line_no" in cleaned:
        lines = raw.select(texts)
    else:
        place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
                 F.monotonically_increasing_id().alias("_pos")]
        lines = dense_keys(raw.select(*texts, *place), ["_file", "_block", "_pos"], "line_no")
    return lines.select(*[
        F.col(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).cast(f.dataType).alias(f.name)
        for f in EXTRACT_SCHEMA.fields
    ])
