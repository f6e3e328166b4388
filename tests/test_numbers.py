"""Sums, shares, exported numbers and cells at the edges of their types."""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from tillsight.functions.aggregates import money_sum
from tillsight.operators.approx import frequent_items
from tillsight.operators.rankings import product_vs_all, top_product_share
from tillsight.operators.staging import distinct_lines
from tillsight.operators.trends import store_month_revenue
from tillsight.sources.files import decimal_text, export_csv


def test_sums_hold_amounts_beyond_the_decimal_type(spark):
    rows = spark.createDataFrame([("a", 1e30), ("a", 1.0), ("b", 0.1), ("b", 0.2), ("b", -0.3), ("c", None)], "k string, v double")
    assert dict(rows.groupBy("k").agg(money_sum("v")).collect()) == {"a": 1e30, "b": 0.0, "c": None}


def test_shares_of_a_zero_total_are_null(spark):
    rows = [(1, "x", "2024-01", 0.1), (1, "y", "2024-01", 0.2), (1, "z", "2024-01", -0.3), (2, "x", "2024-01", 1.0), (2, "y", "2024-01", 3.0)]
    lines = spark.createDataFrame(rows, "shop_id long, store string, month string, revenue double")
    products = lines.withColumnRenamed("store", "product")
    for out in (store_month_revenue(lines), top_product_share(products), product_vs_all(products)):
        assert sorted(r.share for r in out.where("shop_id = 2").collect()) == [0.25, 0.75]
        assert {r.share for r in out.where("shop_id = 1").collect()} == {None}


def test_exported_numbers_read_back_as_they_were(spark):
    texts = {0.12345678901234: "0.12345678901234", 1e-11: "0.00000000001", 1e30: "1.0E30", 100.0: "100", 0.0: "0", -2.5: "-2.5", 12345678.9: "12345678.9"}
    rows = spark.createDataFrame([(v,) for v in texts], "v double").select("v", decimal_text(F.col("v"))).collect()
    assert dict(rows) == texts


def test_exported_text_keeps_its_blanks(spark, tmp_path):
    rows = spark.createDataFrame([(1, "Tea ", 2.0), (1, " 'x' \"y\"", 3.0)], "shop_id long, product string, revenue double")
    export_csv(rows, str(tmp_path / "out"), order="revenue")
    back = spark.read.option("header", True).option("escape", '"').csv(str(tmp_path / "out"))
    assert {r[0] for r in back.collect()} == {"Tea ", " 'x' \"y\""}


def test_exported_rows_are_in_order_of_value(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a", 10.0), (1, "b", 9.0), (1, "c", 100.0)], "shop_id long, product string, revenue double")
    export_csv(rows.coalesce(1), str(tmp_path / "out"), order="revenue")
    files = sorted((tmp_path / "out" / "shop_id=1").glob("*.csv"))
    assert [line for f in files for line in f.read_text().splitlines()[1:]] == ["b,9", "a,10", "c,100"]


def test_top_items_are_complete_when_all_are_equally_frequent(spark):
    table = spark.createDataFrame([(f"p{i % 300:03}",) for i in range(900)] + [("p007",), (None,)], "product string")
    got = [tuple(r) for r in frequent_items(table, "product", 20).collect()]
    assert got == [(1, "p007", 4)] + [(i + 2, f"p{i + (i > 6):03}", 3) for i in range(19)]


def test_money_sums_equal_exact_sums(spark):
    """Refunds, fractions of a cent, and sums beyond what a double can count in millionths."""
    chance = random.Random(3)
    groups = {"small": 1e3, "large": 1e9, "huge": 1e13}
    rows = [(k, round(chance.uniform(-0.2, 1) * size, chance.choice([0, 1, 2, 6 if size < 1e9 else 2])))
            for k, size in groups.items() for _ in range(500)]
    table = spark.createDataFrame(rows, "k string, v double").repartition(5)
    want = {k: float(sum(Decimal(str(v)) for g, v in rows if g == k)) for k in groups}
    assert dict(table.groupBy("k").agg(money_sum("v")).collect()) == want
    plan = table.groupBy("k").agg(money_sum("v"))._jdf.queryExecution().optimizedPlan().toString()
    assert "try_sum(try_cast" not in plan and "as decimal(28,6)" not in plan  # no decimal is made for each amount


def test_copies_of_a_line_are_dropped(spark):
    rows = [(u, n, f"{u}-{n}") for u in (1, 2, None) for n in (1, 2, 3, None)]
    table = spark.createDataFrame(rows * 3 + rows[:5], "upload_id long, line_no long, product string")
    assert sorted(map(str, map(tuple, distinct_lines(table).collect()))) == sorted(map(str, rows))
