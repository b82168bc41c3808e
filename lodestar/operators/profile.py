"""Column profiles of any DataFrame: schema, missing values, distinct values, frequencies, roles.

Every profile is computed in one aggregation pass over the data (two for the
roles), and the one-row result is turned into one row per column with
``explode`` on the executors; nothing but the final small table is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.functions import parses_as_date, reads_as_number
from lodestar.operators.keys import rank_within

# A text column takes a role when at least 9 in 10 of its non-NULL values parse (integer test, no rounding).
ROLE_SHARE = (9, 10)


def _is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def _is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if _is_float(df.schema[name].dataType) else c.isNull()


def _present(df: DataFrame, name: str) -> Column:
    """The column's value, or NULL where it is missing (NaN counts as missing for floats)."""
    c = F.col(name)
    if _is_float(df.schema[name].dataType):
        # Adding 0.0 turns -0.0 into 0.0, so both count as one value.
        return F.when(~F.isnan(c), c + F.lit(0.0))
    return c


def _per_column(one_row: DataFrame, columns: Sequence[str], fields: dict[str, str]) -> DataFrame:
    """Turn a one-row aggregate with ``{field}_{i}`` columns into one row per input column."""
    rows = [
        F.struct(F.lit(i + 1).cast("int").alias("position"), F.lit(c).alias("column_name"),
                 *[F.col(f"{f}_{i}").cast(t).alias(f) for f, t in fields.items()])
        for i, c in enumerate(columns)
    ]
    return one_row.select(F.explode(F.array(*rows)).alias("v")).select("v.*")


def schema_table(df: DataFrame) -> DataFrame:
    """Position, name and stored type (Spark simple string) of each column."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")


def shape(df: DataFrame) -> DataFrame:
    """Row and column counts."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (NULL, and NaN in floating columns); blank text is a value."""
    aggs = [F.count_if(_missing(df, c)).alias(f"n_null_{i}") for i, c in enumerate(df.columns)]
    return _per_column(df.agg(*aggs), df.columns, {"n_null": "bigint"}).select("column_name", "n_null")


def _stacked_values(df: DataFrame) -> DataFrame:
    """(position, value as text) for every non-missing cell; floats are normalised so equal numbers give equal text."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), _present(df, c).cast("string").alias("value"))
        for i, c in enumerate(df.columns)
    ])).alias("kv")).select("kv.*").where(F.col("value").isNotNull())


def _distinct_per_position(df: DataFrame) -> DataFrame:
    """Exact distinct non-missing values per column position.

    Cells are stacked as narrow (position, text) pairs and de-duplicated by one
    grouped aggregation (combined map-side), then counted per position. Within
    a column every value has one text form, so counting texts counts values.
    """
    pairs = _stacked_values(df).distinct()
    return pairs.groupBy("position").agg(F.count(F.lit(1)).alias("n_distinct"))


def _with_all_positions(df: DataFrame, counts: DataFrame, field: str) -> DataFrame:
    positions = df.sparkSession.createDataFrame(list(enumerate(df.columns, start=1)), "position int, column_name string")
    return positions.join(counts, "position", "left").select(
        "position", "column_name", F.coalesce(F.col(field), F.lit(0)).cast("bigint").alias(field))


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct non-missing values per column; text compares exactly, numbers by value."""
    return _with_all_positions(df, _distinct_per_position(df), "n_distinct").select("column_name", "n_distinct")


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-missing values per column.

    Cells are stacked as (position, text) pairs and sketched per position: one
    pass, and only one small sketch per column and task crosses the shuffle.
    With ``rsd=0.01`` a 5% error is five standard errors away (and small
    cardinalities are counted almost exactly); sketches merge by register
    maximum, so the result does not depend on row order or partitioning.
    """
    sketches = _stacked_values(df).groupBy("position").agg(
        F.approx_count_distinct("value", rsd).alias("n_distinct_est"))
    counted = _with_all_positions(df, sketches, "n_distinct_est")
    return counted.select("column_name", F.col("n_distinct_est").cast("double").alias("n_distinct_est"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency of each non-NULL value per column, ranked most frequent first, ties by value.

    Values are stacked as (column, text) pairs and counted in one grouped
    aggregation; the ranks come from a distributed dense numbering, so a
    column with very many distinct values is not ranked in one task.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("kv")).select("kv.*").where(F.col("value").isNotNull())
    counted = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = rank_within(counted, ["column_name"], [F.col("n").desc(), F.col("value").asc()], "rank")
    return ranked.select("column_name", "value", "n", F.col("rank").cast("int").alias("rank"))


def _role_aggregates(df: DataFrame) -> list[Column]:
    aggs = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        aggs.append(F.count(c).alias(f"present_{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(parses_as_date(c)).alias(f"dates_{i}"))
            aggs.append(F.count_if(reads_as_number(c)).alias(f"numbers_{i}"))
        else:
            aggs += [F.lit(0).alias(f"dates_{i}"), F.lit(0).alias(f"numbers_{i}")]
    return aggs


def _role_columns(df: DataFrame) -> list[Column]:
    roles = []
    for i, f in enumerate(df.schema.fields):
        present, dates, numbers = F.col(f"present_{i}"), F.col(f"dates_{i}"), F.col(f"numbers_{i}")
        is_text = isinstance(f.dataType, T.StringType)
        role = (
            F.when(present == 0, F.lit("qualitative"))
            .when(F.lit(is_text) & (dates * ROLE_SHARE[1] >= present * ROLE_SHARE[0]), F.lit("temporal"))
            .when(F.lit(_is_numeric(f.dataType)), F.lit("quantitative"))
            .when(F.lit(is_text) & (numbers * ROLE_SHARE[1] >= present * ROLE_SHARE[0]), F.lit("quantitative"))
            .otherwise(F.lit("qualitative"))
        )
        roles.append(role.alias(f"role_{i}"))
    return roles


def column_roles(df: DataFrame) -> DataFrame:
    """Each column's role: 'temporal', 'quantitative' or 'qualitative'.

    A text column is temporal when at least 90% of its non-NULL values parse as
    day-first dates; a column is quantitative when its type is numeric or when at
    least 90% of its text values read as numbers once commas are removed.
    """
    one = df.agg(*_role_aggregates(df))
    return _per_column(one.select(*_role_columns(df)), df.columns, {"role": "string"}).select("column_name", "role")


def column_report(df: DataFrame) -> DataFrame:
    """Position, stored type, missing values, distinct values and role of every column.

    Two passes: one aggregation for missing values and roles, one stacked
    de-duplication for the distinct counts.
    """
    aggs = [F.count_if(_missing(df, c)).alias(f"n_null_{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs, *_role_aggregates(df))
    per_column = one.select(*[F.col(f"n_null_{i}") for i in range(len(df.columns))], *_role_columns(df))
    report = _per_column(per_column, df.columns, {"n_null": "bigint", "role": "string"})
    distinct = _with_all_positions(df, _distinct_per_position(df), "n_distinct").select("position", "n_distinct")
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    data_type = F.create_map(*[F.lit(x) for kv in types.items() for x in kv])
    return report.join(distinct, "position").select(
        "position", "column_name", data_type[F.col("column_name")].alias("data_type"), "n_null", "n_distinct", "role")


def readiness(df: DataFrame, min_rows: int = 15000, min_columns: int = 20, max_missing_share: float = 0.05) -> DataFrame:
    """Whether a table is fit for a warehouse: five checks with the observed value and a verdict.

    'rows' and 'columns' must exceed their thresholds; 'temporal' needs a date
    column; 'kinds' needs both quantitative and qualitative columns; 'missing' is
    the share of NULL (or NaN) cells, at most ``max_missing_share``.
    """
    n_cols = len(df.columns)
    nulls = df.agg(F.count(F.lit(1)).alias("n_rows"),
                   *[F.count_if(_missing(df, c)).alias(f"m{i}") for i, c in enumerate(df.columns)])
    missing_cells = sum((F.col(f"m{i}") for i in range(n_cols)), F.lit(0)) if n_cols else F.lit(0)
    roles = column_roles(df).agg(
        F.count_if(F.col("role") == "temporal").alias("n_temporal"),
        F.count_if(F.col("role") == "quantitative").alias("n_quant"),
        F.count_if(F.col("role") == "qualitative").alias("n_qual"),
    )
    both = nulls.select(F.lit(1).alias("_k"), "n_rows", missing_cells.alias("missing")).join(
        roles.select(F.lit(1).alias("_k"), "*"), "_k"
    )
    share = F.when(F.col("n_rows") > 0, F.col("missing") / (F.col("n_rows") * F.lit(n_cols))).otherwise(F.lit(0.0))
    kinds = F.least("n_quant", "n_qual")
    checks = [
        ("rows", F.col("n_rows"), F.col("n_rows") > min_rows),
        ("columns", F.lit(n_cols), F.lit(n_cols > min_columns)),
        ("temporal", F.col("n_temporal"), F.col("n_temporal") >= 1),
        ("kinds", kinds, kinds >= 1),
        ("missing", share, share <= max_missing_share),
    ]
    rows = [F.struct(F.lit(name).alias("check"), obs.cast("double").alias("observed"), ok.alias("passed"))
            for name, obs, ok in checks]
    return both.select(F.explode(F.array(*rows)).alias("v")).select("v.*")
