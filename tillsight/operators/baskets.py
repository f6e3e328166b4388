"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.parsing import strip_ws


def bought_together(lines: DataFrame) -> DataFrame:
    """(shop_id, product_a, product_b, bills, bills_a, bills_b, lift) for products that share a bill.

    A bill is a bill number within a shop's upload; a product counts once on it. Names are compared without case
    and extra white space. ``lift`` is how many times more bills hold both than if customers chose at random.
    """
    name = F.lower(F.regexp_replace(strip_ws(F.col("product")), r"\s+", " "))
    bill = ["shop_id", "upload_id", "bill_no"]
    items = lines.where(F.col("bill_no").isNotNull()).select(*bill, name.alias("product")).where(
        F.col("product") != "").distinct()
    bills = items.select(*bill).distinct().groupBy("shop_id").agg(F.count(F.lit(1)).alias("_all"))
    single = items.groupBy("shop_id", "product").agg(F.count(F.lit(1)).alias("_n"))
    pairs = (items.withColumnRenamed("product", "product_a").join(items.withColumnRenamed("product", "product_b"), bill)
             .where("product_a < product_b").groupBy("shop_id", "product_a", "product_b").agg(F.count(F.lit(1)).alias("bills")))
    for side in ("a", "b"):
        of = single.select("shop_id", F.col("product").alias(f"product_{side}"), F.col("_n").alias(f"bills_{side}"))
        pairs = pairs.join(of, ["shop_id", f"product_{side}"])
    lift = F.col("bills") * F.col("_all") / (F.col("bills_a") * F.col("bills_b"))
    return pairs.join(bills, "shop_id").select(
        "shop_id", "product_a", "product_b", "bills", "bills_a", "bills_b", lift.alias("lift"))
