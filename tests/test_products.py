"""Reports on products: small made-up sales with hand-worked results, and a brute-force reading of the kept sales."""

import os
import time
from collections import Counter, defaultdict

import pytest

from tillsight.operators.products import change_drivers, product_catalogue, trend_alerts
from tillsight.plans import shops

SCHEMA = "shop_id long, month string, product string, category string, quantity double, revenue double"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_spellings_are_one_product(spark):
    sales = [(1, "2024-01", "Green  Tea", "Drinks", 1.0, 2.0), (1, "2024-01", " green tea ", "drinks ", 1.0, 3.0),
             (2, "2024-01", "Green  Tea", "Food", 1.0, None), (2, "2024-02", "GREEN\tTEA", "", 1.0, 4.0),
             (2, "2024-02", "Jam", None, 1.0, 5.0), (3, "2024-02", "jam", " ", 1.0, 6.0),
             (3, "2024-02", None, "Food", 1.0, 7.0), (3, "2024-02", "  ", "Food", 1.0, 8.0)]
    assert rows(product_catalogue(spark.createDataFrame(sales, SCHEMA))) == [
        ("green tea", "Green  Tea", 3, "drinks", 2, 4, 9.0), ("jam", "Jam", 2, None, 2, 2, 11.0)]


def test_change_is_split_into_units_and_price(spark):
    sales = [(1, "2023-12", "Tea", None, 9.0, 99.0), (1, "2024-01", "Tea", None, 2.0, 10.0), (1, "2024-03", "TEA ", None, 3.0, 18.0),
             (1, "2024-01", "Jam", None, 1.0, 4.0), (1, "2024-03", None, None, 1.0, 1.0), (1, "2024-03", " ", None, 1.0, 2.0),
             (2, "2024-01", "Tea", None, 1.0, 1.0)]
    assert rows(change_drivers(spark.createDataFrame(sales, SCHEMA))) == [
        (1, "jam", 4.0, 0.0, 1.0, 0.0, -4.0, -4.0, 0.0), (1, "tea", 10.0, 18.0, 2.0, 3.0, 8.0, 5.0, 3.0),
        (1, None, 0.0, 3.0, 0.0, 2.0, 3.0, 3.0, 0.0)]


def test_runs_end_in_the_last_month_of_the_shop(spark):
    sales = [(1, "2024-01", "Tea", "Drinks", 1.0, 5.0), (1, "2024-02", "tea", "drinks", 1.0, 3.0), (1, "2024-04", "Tea", "Drinks", 1.0, 4.0),
             (1, "2024-05", "Tea", None, 1.0, 6.0), (1, "2024-02", "Jam", " ", 1.0, 2.0), (1, "2024-05", "Rice", None, 1.0, 1.0),
             (2, "2024-01", "Tea", None, 1.0, 1.0), (2, "2024-02", "Tea", None, 1.0, 1.004)]
    # The shop: 5, 5, 4, 7. Drinks: 5, 3, 4, 0. Tea: 5, 3, 4, 6. Jam: 2, 0, 0, so it ends without a move; rice has one month.
    assert rows(trend_alerts(spark.createDataFrame(sales, SCHEMA))) == [
        (1, "category", "drinks", "down", 1, "2024-04", 4.0, 0.0), (1, "product", "tea", "up", 2, "2024-02", 3.0, 6.0),
        (1, "shop", None, "up", 1, "2024-04", 4.0, 7.0)]


def test_a_long_series_takes_time_in_proportion(spark):
    months = [f"{1900 + i // 12}-{i % 12 + 1:02}" for i in range(1200)]
    sales = [(1, month, "Tea", None, 1.0, float(i)) for i, month in enumerate(months)]
    started = time.monotonic()
    assert rows(trend_alerts(spark.createDataFrame(sales, SCHEMA))) == [
        (1, "product", "tea", "up", 1199, "1900-01", 0.0, 1199.0), (1, "shop", None, "up", 1199, "1900-01", 0.0, 1199.0)]
    assert time.monotonic() - started < 30


@pytest.mark.parametrize("report", [product_catalogue, change_drivers, trend_alerts])
def test_no_sales_give_no_rows(spark, report):
    assert report(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports_add_up_to_the_clean_sales(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    clean = shops.clean_shop_orders(spark, data).collect()
    lines, spellings, by_month = Counter(), defaultdict(set), defaultdict(Counter)
    for r in clean:
        name = " ".join((r["product"] or "").lower().split())
        by_month[r["shop_id"]][r["month"]] += r["revenue"]
        if name:
            lines[name] += 1
            spellings[name].add(r["product"])
    catalogue = shops.product_catalogue(spark, data).collect()
    assert {r["product"]: r["lines"] for r in catalogue} == lines
    assert {r["product"]: r["spellings"] for r in catalogue} == {k: len(v) for k, v in spellings.items()}
    change = Counter()
    for r in shops.revenue_change_drivers(spark, data).collect():
        change[r["shop_id"]] += r["units_effect"] + r["price_effect"]
    last_two = {s: [m[k] for k in sorted(m)[-2:]] for s, m in by_month.items() if len(m) > 1}
    assert change == pytest.approx({s: b - a for s, (a, b) in last_two.items()}, abs=0.01)
    whole = {r["shop_id"]: r["direction"] for r in shops.trend_alerts(spark, data).where("kind = 'shop'").collect()}
    assert whole == {s: "up" if b > a else "down" for s, (a, b) in last_two.items() if abs(a - b) >= 0.005}
