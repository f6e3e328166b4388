"""The kept tables follow the received lines and rebuild only what changed. The lines are made up for the test."""

import datetime as dt

import pytest

from tillsight.operators.cleaning import distinct_sales
from tillsight.operators.staging import distinct_lines, stage_lines
from tillsight.plans import sales_tables
from tillsight.plans.sales_tables import clean_sales, current_lines, refresh_sales
from tillsight.sources.versions import latest_version

T = dt.datetime(2024, 5, 1)
ORDERS = ("upload_id long, shop_id long, line_no long, bill_no string, order_date string, product string, category string, "
          "qty string, unit_price string, total_sales string, store string, ingested_at timestamp_ntz")
FILES = "upload_id long, shop_id long, file_name string, uploaded_at timestamp_ntz"


def line(upload, shop, no, date, amount):
    return upload, shop, no, "b1", date, "Tea", "Drinks", "1", "5", amount, "Main", T


@pytest.fixture
def tables(spark, tmp_path):
    def write(orders, files):
        spark.createDataFrame(orders, ORDERS).write.mode("overwrite").parquet(f"{tmp_path}/shop_orders.parquet")
        spark.createDataFrame([(u, s, name, T + dt.timedelta(days=u)) for u, s, name in files], FILES).write.mode(
            "overwrite").parquet(f"{tmp_path}/upload_files.parquet")
        return str(tmp_path)
    return write


def sales(spark, data):
    return sorted((r["shop_id"], r["month"], r["revenue"]) for r in clean_sales(spark, data).collect())


def held_in(spark, data):
    folder = refresh_sales(spark, data)
    shops = spark.read.parquet(f"{folder}/shops/version={latest_version(spark, f'{folder}/shops')}")
    return {r["shop_id"]: r["built"] for r in shops.collect()}


def test_a_refresh_builds_changed_shops_only(spark, tables):
    orders = [line(1, 7, 1, "2024-01-05", "10"), line(1, 7, 2, "2024-02-05", "20"), line(2, 8, 1, "2024-01-09", "5")]
    data = tables(orders, [(1, 7, "jan.csv"), (2, 8, "a.csv")])
    assert sales(spark, data) == [(7, "2024-01", 10.0), (7, "2024-02", 20.0), (8, "2024-01", 5.0)]
    first = held_in(spark, data)
    assert held_in(spark, data) == first  # a rerun changes nothing

    # Shop 7 sends its file again with a corrected amount; shop 9 is new; shop 8 stays as it is.
    orders += [line(3, 7, 1, "2024-01-05", "11"), line(4, 9, 1, "2024-03-01", "1")]
    files = [(1, 7, "jan.csv"), (2, 8, "a.csv"), (3, 7, "jan.csv"), (4, 9, "b.csv")]
    data = tables(orders, files)
    assert sales(spark, data) == [(7, "2024-01", 11.0), (8, "2024-01", 5.0), (9, "2024-03", 1.0)]
    second = held_in(spark, data)
    assert second[8] == first[8] and second[7] == second[9] > first[7]
    assert {r["upload_id"] for r in current_lines(spark, data).collect()} == {2, 3, 4}

    # The same rows in new files: nothing is built again. Then a shop loses its lines.
    assert held_in(spark, tables(orders[::-1], files)) == second
    assert sales(spark, tables(orders[:3], files[:2])) == [(7, "2024-01", 10.0), (7, "2024-02", 20.0), (8, "2024-01", 5.0)]
    assert sales(spark, tables(orders[2:3], files[1:2])) == [(8, "2024-01", 5.0)]


def test_a_refresh_that_stops_half_way_leaves_the_tables_as_they_were(spark, tables, monkeypatch):
    data = tables([line(1, 7, 1, "2024-01-05", "10")], [(1, 7, "a.csv")])
    before = held_in(spark, data)
    data = tables([line(1, 7, 1, "2024-01-05", "99")], [(1, 7, "a.csv")])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(sales_tables, "clean_staged_lines", stop)
        with pytest.raises(RuntimeError):
            refresh_sales(spark, data)
    folder = sales_tables.tables_dir(spark, data)
    assert latest_version(spark, f"{folder}/shops") == before[7]
    assert sales(spark, data) == [(7, "2024-01", 99.0)]


def test_many_versions_are_brought_together(spark, tables, monkeypatch):
    monkeypatch.setattr(sales_tables, "MAX_VERSIONS", 2)
    orders, files = [], []
    for shop in range(4):
        orders.append(line(shop, shop, 1, "2024-01-05", str(shop + 1)))
        files.append((shop, shop, "a.csv"))
        data = tables(orders, files)
        assert sales(spark, data) == [(s, "2024-01", s + 1.0) for s in range(shop + 1)]
        assert len(set(held_in(spark, data).values())) <= 2


def test_no_lines_at_all(spark, tables):
    data = tables([], [])
    assert sales(spark, data) == [] and current_lines(spark, data).count() == 0


def test_many_small_shops_share_files(spark, tables):
    shops = range(60)
    data = tables([line(s, s, 1, "2024-01-05", str(s + 1)) for s in shops], [(s, s, "a.csv") for s in shops])
    assert sales(spark, data) == [(s, "2024-01", s + 1.0) for s in shops]
    for rows in (clean_sales(spark, data), current_lines(spark, data)):
        assert len(rows.inputFiles()) < len(shops) / 2


def spread_first(rows):
    """Whether rows are shuffled before any step looks for copies among them."""
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return 0 <= plan.rfind("Aggregate") < plan.find("Exchange")


def test_copies_of_lines_are_sought_after_one_shuffle(spark):
    rows = [line(1, 1, n, "2024-05-01", "5") for n in (1, 2, 2, 3)]
    lines = distinct_lines(spark.createDataFrame(rows, ORDERS))
    assert spread_first(lines)
    assert sorted(r.line_no for r in lines.collect()) == [1, 2, 3]


def test_repeated_sales_are_sought_after_one_shuffle(spark):
    """Null values are equal to each other."""
    rows = [(1, bill, None, product, None, 1.0, "5", 5.0, None) for bill, product in (
        ("b1", "Tea"), ("b1", "Tea"), ("b1", "Rice"), (None, "Tea"), (None, "Tea"))]
    sales = distinct_sales(spark.createDataFrame(rows, "shop_id long, bill_no string, order_ts timestamp_ntz, product string, "
                                                 "category string, quantity double, unit_price string, revenue double, store string"))
    assert spread_first(sales)
    assert sales.count() == 3


def test_cells_are_read_before_lines_are_joined(spark):
    staged = stage_lines(spark.createDataFrame([line(1, 1, 1, " 2024-05-01 ", "Rs 5")], ORDERS))
    joins = staged._jdf.queryExecution().executedPlan().toString().split("Exchange")[0]
    assert "Join" in joins and "regexp_replace" not in joins
    assert [(r.order_ts, r.quantity, r.revenue, r.raw_date) for r in staged.collect()] == [(T, 1.0, 5.0, " 2024-05-01 ")]


def test_sales_of_a_shop_stay_together(spark):
    small = "spark.sql.adaptive.coalescePartitions.enabled"  # so few rows would all come to one task
    spark.conf.set(small, "false")
    rows = [(n % 40, str(n), T, "Tea", "Drinks", 1.0, "5", 5.0, "Main") for n in range(4000)]
    sales = spark.createDataFrame(rows, "shop_id long, bill_no string, order_ts timestamp_ntz, product string, category string, "
                                  "quantity double, unit_price string, revenue double, store string")
    try:
        held = distinct_sales(sales).rdd.mapPartitionsWithIndex(lambda task, rows: [(task, r["shop_id"]) for r in rows]).collect()
    finally:
        spark.conf.unset(small)
    assert len(held) == 4000 and len(set(held)) < 2 * 40
