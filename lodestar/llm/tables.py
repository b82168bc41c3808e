"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.session import new_work_dir, shuffles_freed

#: A separator between words: ASCII white space.
SPACES = r"[\x20\x09-\x0D]+"
#: Joins that move whole texts run in so many portions, one after the other.
PORTIONS = 8


def read_documents(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def staged(frame: DataFrame) -> DataFrame:
    """The frame's rows as a table in the shared checkpoint folder.

    Later steps read them instead of computing them again, and Spark plans its
    joins with them by their real size.
    """
    folder = new_work_dir(frame.sparkSession, "staged")
    frame.write.option("compression", "zstd").parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def staged_in_portions(frame: DataFrame, key: str, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """step(frame) as a table in the shared checkpoint folder, made for one portion of the keys after the other.

    The shuffle files of a portion are deleted before the next one starts, so the disk
    never holds those of all texts. The frame is read once for each portion. step has to
    give the rows of a key without regard to those of other keys.
    """
    folder = new_work_dir(frame.sparkSession, "staged")
    portion = F.pmod(F.xxhash64(key), F.lit(PORTIONS))
    with shuffles_freed(frame.sparkSession):
        for n in range(PORTIONS):
            rows = step(frame.where(portion == n))
            rows.write.mode("append").option("compression", "zstd").parquet(folder)
    return frame.sparkSession.read.schema(rows.schema).parquet(folder)


def words_of(text: Column) -> Column:
    """The words of a text, unchanged; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def let(value: Column, use) -> Column:
    """use(value) with value computed once, however often use() refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
