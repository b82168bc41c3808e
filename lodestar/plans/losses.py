"""Predict which order lines lose money from what is known when they are sold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.sources.tables import read_snapshot

#: Groups of lines whose share of losses is learnt, from wide to narrow.
GROUPS = (("discount_step",), ("discount_step", "sales_step"), ("discount_step", "product_fk"))
#: A group's own share counts as much as that of the wider group once it has so many lines.
WEIGHT = 50


def loss_probability(lines: DataFrame, learnt: DataFrame, groups: Sequence[Sequence[str]] = GROUPS) -> DataFrame:
    """Add ``p_loss`` to lines from the share of losses (``is_loss``) among learnt lines of the same groups.

    Each group corrects the estimate of the one before by its own lines, and the more
    so the more it has; unknown products keep the wider estimate. Without any
    learnt line the probability is one half.
    """
    loss = F.col("is_loss").cast("int")
    overall = learnt.agg(F.avg(loss)).first()[0]
    p = F.lit(0.5 if overall is None else overall)
    kept = lines.columns
    for i, group in enumerate(groups):
        seen = learnt.groupBy(*[F.col(c).alias(f"_{i}_{c}") for c in group]).agg(F.count("*").alias(f"_n{i}"), F.sum(loss).alias(f"_losses{i}"))
        lines = lines.join(seen, [F.col(c).eqNullSafe(F.col(f"_{i}_{c}")) for c in group], "left")
        p = (F.coalesce(f"_losses{i}", F.lit(0)) + WEIGHT * p) / (F.coalesce(f"_n{i}", F.lit(0)) + WEIGHT)
    return lines.select(*kept, p.alias("p_loss"))


def predict_loss_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The probability of a loss for every order line of the last year, learnt from the lines before it."""
    t = read_snapshot(spark, source_dir, ("order", "order_details"))
    lines = t["order_details"].join(t["order"].select(F.col("id").alias("order_fk"), "order_date"), "order_fk")
    last = lines.agg(F.max("order_date")).first()[0]
    until = F.date_sub(F.lit(last).cast("date"), 365)
    # Discounts in steps of 5%, sales in powers of e.
    lines = lines.select(
        "id", "order_date", "product_fk", F.coalesce(F.col("profit") < 0, F.lit(False)).alias("is_loss"),
        F.round(F.col("discount").cast("double") * 20).alias("discount_step"),
        F.round(F.log1p(F.col("sales").cast("double"))).alias("sales_step"))
    later = lines.where(F.col("order_date") > until)
    return loss_probability(later, lines.where(F.col("order_date") <= until)).select("id", "is_loss", "p_loss")
