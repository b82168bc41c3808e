"""Order values of any period stay within the allowed error, and losses are predicted from earlier lines only."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar.plans import losses, order_values


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_values_stay_within_one_percent(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    order, details = (spark.read.parquet(f"{path}/{t}.parquet").toPandas() for t in ("src_order", "src_order_details"))
    value = details.assign(sales=details.sales.astype(float)).groupby("order_fk").sales.sum()
    order = order[order.id.isin(value.index)]
    day, value = np.array(order.order_date, dtype="datetime64[D]"), value[order.id].to_numpy()
    found = order_values.trailing_order_values(spark, path).collect()
    assert len(found) == 9 * len(np.unique(day))
    for row in found:
        end = np.datetime64(row.end_date)
        within = value[(day <= end) & (day > end - row.days)]
        assert row.n_orders == len(within)
        assert (within < row.order_value * (1 - 1e-6)).mean() <= (row.percent + 1) / 100
        assert (within <= row.order_value * (1 + 1e-6)).mean() >= (row.percent - 1) / 100


def test_many_orders_a_day_stay_within_one_percent(spark):
    order = spark.range(60_000).select("id", F.date_add(F.lit(dt.date(2020, 1, 1)), (F.col("id") % 3).cast("int")).alias("order_date"))
    daily = order_values.daily_summaries(order, order.select(F.col("id").alias("order_fk"), F.col("id").alias("sales")))
    for row in order_values.values_of_periods(daily, [2], [10, 50, 90]).where("end_date > '2020-01-01'").collect():
        assert row.n_orders == 40_000
        assert abs(row.order_value / 60_000 - row.percent / 100) < 0.01


def test_predictions_beat_the_overall_share_and_ignore_later_profit(spark, data_root, tmp_path):
    path = os.path.join(data_root, "sf0.01")
    found = losses.predict_loss_lines(spark, path).toPandas()
    lines = spark.read.parquet(f"{path}/src_order_details.parquet")
    order = spark.read.parquet(f"{path}/src_order.parquet")
    dated = lines.join(order.select(F.col("id").alias("order_fk"), "order_date"), "order_fk")
    until = dated.agg(F.max("order_date")).first()[0] - dt.timedelta(days=365)
    share = dated.where(F.col("order_date") <= until).agg(F.avg((F.col("profit") < 0).cast("int"))).first()[0]
    assert len(found) == dated.where(F.col("order_date") > until).count()
    assert found.p_loss.between(0, 1).all()
    assert ((found.p_loss - found.is_loss) ** 2).mean() <= 0.9 * ((share - found.is_loss) ** 2).mean()

    later = dated.where(F.col("order_date") > until).select("id", F.lit(True).alias("later"))
    turned = lines.join(later, "id", "left").withColumn("profit", F.when(F.col("later"), -F.col("profit")).otherwise(F.col("profit")))
    turned.drop("later").write.parquet(f"{tmp_path}/src_order_details.parquet")
    order.write.parquet(f"{tmp_path}/src_order.parquet")
    again = losses.predict_loss_lines(spark, str(tmp_path)).toPandas()
    assert np.allclose(found.set_index("id").p_loss.sort_index(), again.set_index("id").p_loss.sort_index())


def test_no_earlier_lines_give_one_half(spark):
    lines = spark.createDataFrame([(1, 0.0, 1.0, None, True)], "id long, discount_step double, sales_step double, product_fk long, is_loss boolean")
    assert losses.loss_probability(lines, lines.where("false")).first().p_loss == 0.5
