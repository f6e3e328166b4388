"""Jobs over the tables in TEST_DATA_DIR compared with brute force, and small made-up cases."""

import datetime as dt
import itertools
import json
import os
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from tillsight.operators.baskets import bought_together
from tillsight.operators.revisions import month_revisions
from tillsight.plans import dashboards, shops, wholesale
from tillsight.plans.wholesale_sql import REGION_MONTHLY_REVENUE_SQL


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_region_revenue_equals_plain_sql(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    con = duckdb.connect()
    for t in ("lineitem", "orders", "customer", "nation", "region"):
        con.execute(f"create view {t} as select * from read_parquet('{data}/{t}.parquet')")
    want = sorted(con.execute(REGION_MONTHLY_REVENUE_SQL).fetchall(), key=str)
    assert sorted(map(tuple, wholesale.region_monthly_revenue(spark, data).collect()), key=str) == want


def test_lines_that_lead_to_no_region_are_one_group(spark, tmp_path):
    day = dt.datetime(2024, 1, 31)
    tables = {
        "lineitem": ([(1, day, 5.0), (2, day, 7.0), (3, day, None), (4, day, 1.0), (9, day, 2.0), (1, None, 8.0), (1, day, 5.0)],
                     "l_orderkey long, l_shipdate timestamp_ntz, l_extendedprice double"),
        "orders": ([(1, 1), (2, None), (3, 2), (4, 3)], "o_orderkey long, o_custkey long"),
        "customer": ([(1, 1), (2, None), (3, 2)], "c_custkey long, c_nationkey int"),
        "nation": ([(1, "N", 1), (1, "N", 1), (2, "M", None)], "n_nationkey int, n_name string, n_regionkey int"),
        "region": ([(1, "EAST"), (1, "EAST")], "r_regionkey int, r_name string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    got = {tuple(r) for r in wholesale.region_monthly_revenue(spark, str(tmp_path)).collect()}
    assert got == {("EAST", "2024-01", 10.0, 2), (None, "2024-01", 10.0, 4)}


def test_orders_forecast_follows_the_formula(spark, small_dir):
    months = duckdb.sql(f"""select strftime(o_orderdate, '%Y-%m') m, sum(o_totalprice) from '{small_dir}/orders.parquet'
                            where o_orderdate is not null group by m order by m""").fetchall()
    y = np.array([v for _, v in months])
    n, x = len(y), np.arange(len(y))
    slope, start = np.polyfit(x, y, 1)
    residual = y - start - slope * x
    got = wholesale.orders_revenue_forecast(spark, small_dir, 5).orderBy("month").collect()
    assert len(got) == 5
    for h, r in enumerate(got):
        value = start + slope * (n + h) + residual[n - 12 + h]
        assert r["forecast"] == pytest.approx(value, abs=0.0051)
        assert r["upper"] - r["forecast"] == pytest.approx(1.5 * residual.std(), rel=1e-6)


def test_products_on_the_same_bill(spark):
    rows = [(1, 1, "a", "Tea"), (1, 1, "a", " tea "), (1, 1, "a", "Rice  Flour"), (1, 1, "b", "TEA"), (1, 1, "b", "rice flour"),
            (1, 1, "b", "Oil"), (1, 2, "a", "Oil"), (1, 1, None, "Tea"), (1, 1, None, "Oil"), (1, 3, "c", None), (1, 3, "c", " "),
            (2, 4, "a", "Oil"), (2, 4, "a", "Tea")]
    got = {tuple(r) for r in bought_together(spark.createDataFrame(
        rows, "shop_id long, upload_id long, bill_no string, product string")).collect()}
    bills = defaultdict(set)
    for shop, upload, bill, product in rows:
        if bill and product and product.strip():
            bills[shop, upload, bill].add(" ".join(product.lower().split()))
    want = set()
    for shop in (1, 2):
        held = [b for (s, *_), b in bills.items() if s == shop]
        single = Counter(p for b in held for p in b)
        for (p, q), n in Counter(pair for b in held for pair in itertools.combinations(sorted(b), 2)).items():
            want.add((shop, p, q, n, single[p], single[q], n * len(held) / (single[p] * single[q])))
    assert got == want and len(want) == 4


def test_a_refresh_writes_what_the_single_jobs_return(spark, small_dir):
    got = {(r["output"], r["shop_id"]): (r["rows"], r["amount"]) for r in dashboards.refresh_dashboards(spark, small_dir).collect()}
    again = {(r["output"], r["shop_id"]): (r["rows"], r["amount"]) for r in dashboards.refresh_dashboards(spark, small_dir).collect()}
    assert got == again
    for name, column in {"shop_kpi_cards": "total_revenue", "monthly_revenue_trend": "revenue", "weekday_revenue": "revenue",
                         "category_month_matrix": "revenue", "top_products": "revenue", "top_product_share": "revenue",
                         "shop_revenue_forecast": "forecast"}.items():
        rows = defaultdict(list)
        for r in getattr(shops, name)(spark, small_dir).collect():
            rows[r["shop_id"]].append(r[column])
        assert {s: v for (o, s), v in got.items() if o == name} == {
            s: (len(v), pytest.approx(sum(v))) for s, v in rows.items()}
    snapshots = {r["shop_id"]: json.loads(r["snapshot"]) for r in shops.business_snapshots(spark, small_dir).collect()}
    assert {s: v for (o, s), v in got.items() if o == "business_snapshots"} == {
        s: (1, snap["total_revenue"]) for s, snap in snapshots.items()}


def test_revisions_explain_a_month(spark):
    """January comes in two files; one is sent again without its February line. The lines are made up for the test."""
    day = [dt.datetime(2024, 2, n) for n in range(1, 10)]
    lines = [(1, 7, "2024-01-05", 10.0), (1, 7, "2024-02-01", 4.0), (2, 7, "2024-01-06", 5.0), (3, 7, "2024-01-05", 11.0),
             (5, 7, "2024-01-07", None), (5, 7, None, 9.0)]
    staged = spark.createDataFrame([(u, s, d and dt.datetime.fromisoformat(d), r, day[u]) for u, s, d, r in lines],
                                   "upload_id long, shop_id long, order_ts timestamp_ntz, revenue double, ingested_at timestamp_ntz")
    files = spark.createDataFrame([(1, 7, "a.csv", day[1]), (2, 7, "b.csv", day[2]), (3, 7, "a.csv", day[3]), (4, 7, "a.csv", day[4])],
                                  "upload_id long, shop_id long, file_name string, uploaded_at timestamp_ntz")
    got = {(r["month"], r["revision"]): tuple(r)[3:] for r in month_revisions(staged, files).collect()}
    assert got == {
        ("2024-01", 1): (1, day[1], 10.0, 1, 10.0), ("2024-01", 2): (2, day[2], 15.0, 2, 5.0),
        ("2024-01", 3): (3, day[3], 16.0, 2, 1.0), ("2024-01", 4): (4, day[4], 5.0, 1, -11.0),
        ("2024-01", 5): (5, day[5], 5.0, 2, 0.0), ("2024-02", 1): (1, day[1], 4.0, 1, 4.0), ("2024-02", 2): (3, day[3], 0.0, 0, -4.0)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_last_revisions_equal_current_lines(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    last = {}
    for r in shops.month_revenue_revisions(spark, data).orderBy("revision").collect():
        last[r["shop_id"], r["month"]] = (r["revenue"], r["lines"])
    want = defaultdict(list)
    for r in shops.merge_reuploaded_files(spark, data).where("order_ts is not null").collect():
        want[r["shop_id"], r["order_ts"].strftime("%Y-%m")].append(r["revenue"] or 0)
    assert {k: v for k, v in last.items() if v[1]} == {k: (pytest.approx(sum(v), abs=0.006), len(v)) for k, v in want.items()}


def test_amounts_and_insights_to_correct(spark, small_dir):
    raw = {(r["upload_id"], r["line_no"]): r for r in spark.read.parquet(f"{small_dir}/shop_orders.parquet").collect()}
    current = {(r["upload_id"], r["line_no"]): r for r in shops.merge_reuploaded_files(spark, small_dir).collect()}
    want = {}
    for key, r in current.items():
        price = float(raw[key]["unit_price"] or 0)
        if r["revenue"] is not None and r["quantity"] > 0 and price > 0:
            expected = r["quantity"] * price
            if abs(abs(r["revenue"]) - expected) > 0.01 * r["quantity"] + 0.005:
                want[key] = (raw[key]["total_sales"], pytest.approx(abs(r["revenue"]) / expected))
    got = {(r["upload_id"], r["line_no"]): (r["raw_amount"], r["factor"]) for r in shops.mistyped_amounts(spark, small_dir).collect()}
    assert got == want and want

    current = {r["shop_id"]: r for r in shops.current_shop_insights(spark, small_dir).collect()}
    newest = defaultdict(lambda: dt.datetime.min)
    for r in raw.values():
        newest[r["shop_id"]] = max(newest[r["shop_id"]], r["ingested_at"])
    want = {}
    for shop in {r["shop_id"] for r in shops.insight_requests(spark, small_dir).collect()}:
        r = current[shop]
        reason = "missing" if r["reply_id"] is None else "failed" if not r["ok"] else "outdated" if r["requested_at"] < newest[shop] else None
        if reason:
            want[shop] = (reason, r["requested_at"])
    assert {r["shop_id"]: (r["reason"], r["insight_at"]) for r in shops.insight_refresh_queue(spark, small_dir).collect()} == want
