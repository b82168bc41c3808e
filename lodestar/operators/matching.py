"""Pairs of texts that differ by a few typing errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _part(length: Column, number: int, parts: int) -> tuple[Column, Column]:
    """Where one of equally long parts of a text begins (from 0), and its length."""
    start, end = (F.floor(length * n / parts).cast("int") for n in (number, number + 1))
    return start, end - start


def within_edits(texts: DataFrame, id_col: str, text_col: str, groups: Sequence[str], max_edits: int) -> DataFrame:
    """Pairs of rows with equal ``groups`` whose texts are at most ``max_edits`` insertions, deletions or replacements apart.

    The shorter text of a pair is cut into one part more than there may be edits. One
    part is then untouched and stands in the other text, shifted by the edits before it
    at most. Rows therefore only meet where such a part is the same, and no pair is
    missed. NULL groups are equal; NULL texts have no partners. Returns ``a`` and ``b``
    (the smaller and the larger id), ``a_text``, ``b_text`` and ``edits``.
    """
    parts = max_edits + 1
    rows = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.struct(*groups).alias("group"))
    # One hash stands for all groups; they are compared themselves with the texts.
    rows = rows.where("text is not null").withColumns({"length": F.char_length("text"), "within": F.xxhash64("group")})
    key = lambda length, number, part: F.xxhash64("within", length, F.lit(number), part).alias("key")

    own = [key(F.col("length"), n, F.substr("text", start + 1, size)) for n in range(parts) for start, size in [_part(F.col("length"), n, parts)]]
    asked = []
    for shorter in range(max_edits + 1):
        length = F.col("length") - shorter
        for n in range(parts):
            start, size = _part(length, n, parts)
            for shift in range(-max_edits, max_edits + 1):
                fits = (length >= 0) & (start + shift >= 0) & (start + shift + size <= F.col("length"))
                asked.append(F.when(fits, key(length, n, F.substr("text", start + shift + 1, size))))
    index = rows.select("id", "text", "group", F.explode(F.array_distinct(F.array(*own))).alias("key"))
    probes = rows.select(*[F.col(c).alias(f"other_{c}") for c in ("id", "text", "group")],
                         F.explode(F.array_distinct(F.array_compact(F.array(*asked)))).alias("key"))
    edits = F.levenshtein("text", "other_text", max_edits)
    met = index.join(probes, "key").where((F.col("id") != F.col("other_id")) & (F.col("group") == F.col("other_group")))
    near = met.withColumn("edits", edits).where("edits >= 0")
    first = F.col("id") < F.col("other_id")
    pick = lambda one, other, name: F.when(first, F.col(one)).otherwise(F.col(other)).alias(name)
    return near.select(pick("id", "other_id", "a"), pick("other_id", "id", "b"), pick("text", "other_text", "a_text"),
                       pick("other_text", "text", "b_text"), "edits").distinct()
