"""Products under all their spellings, and what the latest months say about them.

Shops type product names freely. Here names are one product when they differ only in case and white space. Every
report first adds up the clean sales by that name, so that later steps see a few rows per product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.aggregates import money_sum
from tillsight.functions.parsing import strip_ws
from tillsight.operators.joins import join_keys
from tillsight.operators.trends import last_delta, monthly_series
from tillsight.session import materialize

# Amounts closer than this are the same amount of money.
SAME_MONEY = 0.005


def norm_name(c: Column) -> Column:
    """A name in lower case with single blanks; null for a blank one."""
    return F.nullif(F.lower(F.trim(F.regexp_replace(c, r"\s+", " "))), F.lit(""))


def product_catalogue(clean: DataFrame) -> DataFrame:
    """One row per product of all shops, with its most frequent spelling and category."""
    category = F.nullif(F.lower(strip_ws(F.col("category"))), F.lit(""))
    sums = materialize(clean.select("*", norm_name(F.col("product")).alias("_name")).where("_name is not null").groupBy(
        "_name", F.col("product").alias("spelling"), category.alias("category"), "shop_id").agg(
        F.count(F.lit(1)).alias("lines"), money_sum("revenue").alias("revenue")))

    def most_frequent(column: str) -> DataFrame:
        """The value on the most lines of each product, the smaller one of equals."""
        counts = sums.where(F.col(column).isNotNull()).groupBy("_name", column).agg(F.sum("lines").alias("n"))
        return counts.groupBy("_name").agg(F.min(F.struct(-F.col("n"), column))[column].alias(column),
                                           F.count(F.lit(1)).alias(f"{column}_count"))

    totals = sums.groupBy("_name", "shop_id").agg(F.sum("lines").alias("lines"), money_sum("revenue").alias("revenue")).groupBy(
        "_name").agg(F.count("shop_id").alias("shops"), F.sum("lines").alias("lines"), money_sum("revenue").alias("revenue"))
    return totals.join(most_frequent("spelling"), "_name").join(most_frequent("category"), "_name", "left").select(
        F.col("_name").alias("product"), F.col("spelling").alias("display_name"), F.col("spelling_count").alias("spellings"),
        "category", "shops", "lines", "revenue")


def change_drivers(clean: DataFrame) -> DataFrame:
    """What each product added to the change between its shop's last two months, by units sold and by price.

    The units' part values the change in units at the earlier month's price. A product without units in one of the months has
    no price to compare; its change counts as one of units. Lines without a product name are one product.
    """
    sums = materialize(clean.groupBy("shop_id", "month", norm_name(F.col("product")).alias("product")).agg(
        money_sum("revenue").alias("revenue"), money_sum("quantity").alias("units")))
    months = last_delta(monthly_series(sums), ["shop_id"]).select("shop_id", "prev_month", "last_month")

    def of(month: str, value: str) -> Column:
        return F.coalesce(money_sum(F.when(F.col("month") == F.col(month), F.col(value))), F.lit(0.0))

    both = join_keys(sums, months, ["shop_id"]).where("month in (prev_month, last_month)").groupBy("shop_id", "product").agg(
        of("prev_month", "revenue").alias("prev"), of("last_month", "revenue").alias("last"),
        of("prev_month", "units").alias("prev_units"), of("last_month", "units").alias("last_units"))
    by_units = F.when((F.col("prev_units") > 0) & (F.col("last_units") > 0),
                      (F.col("last_units") - F.col("prev_units")) * F.col("prev") / F.col("prev_units"))
    return both.withColumn("change", F.col("last") - F.col("prev")).withColumn(
        "units_effect", F.coalesce(by_units, "change")).withColumn("price_effect", F.col("change") - F.col("units_effect"))


def trend_alerts(clean: DataFrame) -> DataFrame:
    """Shops, categories and products whose revenue rose or fell up to the shop's last month, and since when.

    A month of the shop without lines of a category or product counts as 0 from its first month on.
    """
    category = F.nullif(F.lower(strip_ws(F.col("category"))), F.lit(""))
    sums = clean.groupBy("shop_id", "month", category.alias("category"), norm_name(F.col("product")).alias("product")).agg(
        money_sum("revenue").alias("revenue"))
    subjects = F.array(F.struct(F.lit("shop").alias("kind"), F.lit(None).cast("string").alias("name")),
                       F.struct(F.lit("category").alias("kind"), F.col("category").alias("name")),
                       F.struct(F.lit("product").alias("kind"), F.col("product").alias("name")))
    series = materialize(sums.select("shop_id", "month", "revenue", F.inline(subjects)).where("kind = 'shop' or name is not null")
                         .groupBy("shop_id", "kind", "name", "month").agg(F.coalesce(money_sum("revenue"), F.lit(0.0)).alias("revenue")))
    calendar = series.where("kind = 'shop'").groupBy("shop_id").agg(F.sort_array(F.collect_list("month")).alias("calendar"))
    # A subject has one entry a month, so its series fits in a row.
    known = series.groupBy("shop_id", "kind", "name").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "revenue"))).alias("known"), F.min("month").alias("first"))
    months = F.filter("calendar", lambda m: m >= F.col("first"))
    revenues = F.transform(months, lambda m: F.struct(m.alias("month"), F.coalesce(F.col("known")[m], F.lit(0.0)).alias("revenue")))

    def moves(points: Column) -> Column:
        """For each month but the first 1, 0 or -1: how the revenue went from the month before."""
        def move(point: Column, i: Column) -> Column:
            change = F.round(point["revenue"] - F.get(points, i)["revenue"], 6)
            return F.when(F.abs(change) >= SAME_MONEY, F.signum(change)).otherwise(0.0)

        return F.transform(F.slice(points, F.lit(2), F.size(points)), move)

    def latest_run(points: Column, moved: Column) -> Column:
        """The unbroken moves up to the last month; they begin in the month of the last move of another kind."""
        latest = F.get(moved, F.size(moved) - 1)
        start = F.coalesce(F.array_max(F.transform(moved, lambda m, i: F.when(m != latest, i + 1))), F.lit(0))
        return F.transform(F.array(start), lambda at: F.struct(
            F.when(latest > 0, "up").when(latest < 0, "down").alias("direction"), (F.size(moved) - at).alias("steps"),
            F.get(points, at)["month"].alias("since"), F.get(points, at)["revenue"].alias("since_revenue"),
            F.element_at(points, -1)["revenue"].alias("last_revenue")))

    # As variables of a transform, the series and its moves are computed once and not again for every month.
    runs = F.transform(F.array(revenues), lambda points: F.transform(
        F.array(moves(points)), lambda moved: latest_run(points, moved))[0])[0]
    ended = F.filter(runs, lambda run: run["direction"].isNotNull())
    return join_keys(known, calendar, ["shop_id"]).select("shop_id", "kind", "name", F.inline(ended))
