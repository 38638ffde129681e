"""Customers and baskets of the retail order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.operators.relational import attach_scalar
from lectern.plans.warehouse import DAY_FIRST, MONEY

ADDRESS = ["province", "region", "customer_segment"]


def customer_address_history(lines: DataFrame) -> DataFrame:
    """Versions of each customer's address over time, with the sales made under each.

    The line with the largest ``row_id`` gives a day's address; successive order dates with the
    same address are one version, which lasts until the next one starts. Lines without a real
    order date are left out. Lines are summed per customer and date first, so the windows hold
    one row per order date.
    """
    dated = lines.withColumn("date", F.try_to_date("order_date", DAY_FIRST)).where(F.col("date").isNotNull())
    days = dated.groupBy("customer_name", "date").agg(
        F.max(F.struct("row_id", *ADDRESS)).alias("last"), F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.col("sales").cast(MONEY)).alias("sales"))
    by_date = Window.partitionBy("customer_name").orderBy("date")
    address = F.struct(*[F.col(f"last.{c}") for c in ADDRESS])
    moved = (~address.eqNullSafe(F.lag(address).over(by_date))).cast("int")
    versions = (days.withColumn("_moved", moved)
                .withColumn("version", F.sum("_moved").over(by_date).cast("int"))
                .groupBy("customer_name", "version", *[F.col(f"last.{c}").alias(c) for c in ADDRESS])
                .agg(F.min("date").alias("valid_from"), F.sum("n_lines").alias("n_lines"),
                     F.sum("sales").cast("double").alias("sales")))
    following = F.lead("valid_from").over(Window.partitionBy("customer_name").orderBy("version"))
    return versions.select("customer_name", "version", *ADDRESS, "valid_from",
                           F.date_sub(following, 1).alias("valid_to"), "n_lines", "sales")


def basket_items(lines: DataFrame) -> DataFrame:
    """Each product once per order."""
    return lines.select("order_id", "product_name").distinct()


def products_bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with confidence both ways and lift.

    ``items`` are those of ``basket_items``; they are read four times. Pairs are counted on the
    map side before they are shuffled. An unnamed product forms no pair, but its order counts.
    """
    a = items.select("order_id", F.col("product_name").alias("product_a"))
    b = items.select("order_id", F.col("product_name").alias("product_b"))
    pairs = (a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_orders")))
    bought = items.where(F.col("order_id").isNotNull()).groupBy("product_name").agg(F.count(F.lit(1)).alias("n"))
    counted = (pairs.join(bought.select(F.col("product_name").alias("product_a"), F.col("n").alias("_a")), "product_a")
               .join(bought.select(F.col("product_name").alias("product_b"), F.col("n").alias("_b")), "product_b"))
    together = F.col("n_orders").cast("double")
    return (attach_scalar(counted, items.agg(F.count_distinct("order_id").alias("_all")))
            .select("product_a", "product_b", "n_orders", (together / F.col("_a")).alias("confidence_ab"),
                    (together / F.col("_b")).alias("confidence_ba"),
                    (together * F.col("_all") / (F.col("_a").cast("double") * F.col("_b"))).alias("lift")))
