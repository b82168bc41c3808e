"""Exact-size, seeded sampling without replacement, and the complement of a sample.

Every row gets a 64-bit hash of (seed, identity). The sample is the ``k`` rows
with the smallest (hash, identity). The k-th smallest hash is found from two
histograms of the hash's top 16 and next 16 bits: each is a grouped count with
at most 65,536 rows, so only those bounded counts reach the driver and the data
is never sorted or shuffled. Membership depends only on the seed and the
identity, never on partitioning, and every row has the same chance.
"""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_size(n_rows: int, fraction: float) -> int:
    """``round-half-even(fraction * n_rows)``, computed exactly in decimal."""
    return int((Decimal(str(fraction)) * n_rows).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))


def _hash(identity: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed).cast("bigint"), F.col(identity))


def _cut(hist: list, k: int) -> tuple[int, int]:
    """The bucket holding the k-th row (1-based) and the number of rows in earlier buckets."""
    before = 0
    for bucket, n in sorted(hist):
        if before + n >= k:
            return bucket, before
        before += n
    raise ValueError("sample size exceeds the number of rows")


def sample_predicate(df: DataFrame, identity: str, fraction: float, seed: int = 1) -> Column:
    """A boolean expression true on exactly ``round-half-even(fraction * n)`` rows of ``df``.

    ``identity`` is the column that tells rows apart (equal content under two
    identities gives two candidates). The expression compares each row's
    (hash, identity) with the k-th smallest pair, found once and written into
    the plan as literals, so applying it is a narrow filter or projection.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie between 0 and 1")
    h = _hash(identity, seed)
    hashed = df.select(F.col(identity), h.alias("_h"), F.shiftright(h, 48).alias("_b1"),
                       F.shiftright(h, 32).alias("_b2"))
    hist1 = [(r[0], r[1]) for r in hashed.groupBy("_b1").count().collect()]
    n_rows = sum(n for _, n in hist1)
    k = sample_size(n_rows, fraction)
    if k == 0:
        return F.lit(False)
    if k == n_rows:
        return F.lit(True)
    b1, before1 = _cut(hist1, k)
    hist2 = [(r[0], r[1]) for r in hashed.where(F.col("_b1") == b1).groupBy("_b2").count().collect()]
    b2, before2 = _cut(hist2, k - before1)
    remaining = k - before1 - before2
    # Inside the boundary cell (a 2^-32 slice of the hash space) find the last member.
    last = (
        hashed.where(F.col("_b2") == b2).select("_h", identity).orderBy("_h", identity)
        .offset(remaining - 1).limit(1).first()
    )
    h_star, id_star = F.lit(last[0]), F.lit(last[1])
    row_b2, row_h, row_id = F.shiftright(h, 32), h, F.col(identity)
    return (row_b2 < F.lit(b2)) | (
        (row_b2 == F.lit(b2)) & ((row_h < h_star) | ((row_h == h_star) & (row_id <= id_star)))
    )


def exact_sample(df: DataFrame, identity: str, fraction: float, seed: int = 1) -> DataFrame:
    """Rows of ``df`` in a seeded sample of exactly ``round-half-even(fraction * n)`` rows."""
    return df.where(sample_predicate(df, identity, fraction, seed))


def complement(df: DataFrame, sample: DataFrame, identity: str) -> DataFrame:
    """Rows of ``df`` whose identity is not in ``sample``; equal content elsewhere stays."""
    return df.join(sample.select(identity), identity, "left_anti")


def split_flag(df: DataFrame, identity: str, fraction: float, seed: int = 1, flag: str = "split",
               sampled: str = "holdout", rest: str = "main") -> DataFrame:
    """Every row of ``df`` with ``flag`` set to ``sampled`` on an exact seeded sample, else ``rest``."""
    member = sample_predicate(df, identity, fraction, seed)
    return df.withColumn(flag, F.when(member, F.lit(sampled)).otherwise(F.lit(rest)))
