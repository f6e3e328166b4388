"""Line-level jobs compared with plain-SQL statements of their rules, run in DuckDB over the same tables."""

import os

import duckdb
import pytest

from tillsight.plans import shops, shops_sql


def run_sql(data_dir, sql):
    con = duckdb.connect()
    for table in ("shop_orders", "upload_files"):
        con.execute(f"create view {table} as select * from read_parquet('{os.path.join(data_dir, table)}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("job,sql,value", [
    (shops.parse_line_revenue, shops_sql.LINE_REVENUE_SQL, "revenue"),
    (shops.coerce_quantity_job, shops_sql.LINE_QUANTITY_SQL, "quantity"),
    (shops.parse_order_dates, shops_sql.ORDER_DATES_SQL, "order_ts"),
])
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_job_equals_plain_sql(spark, data_root, job, sql, value, folder):
    data_dir = os.path.join(data_root, folder)
    got = {(r.upload_id, r.line_no): r[value] for r in job(spark, data_dir).collect()}
    want = {(u, n): v for u, n, _, v in run_sql(data_dir, sql)}
    if value == "order_ts":
        formats = {(r.upload_id, r.line_no): r.date_format for r in job(spark, data_dir).collect()}
        assert formats == {(u, n): f for u, n, f, _ in run_sql(data_dir, sql)}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_quarantine_equals_plain_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {(r.upload_id, r.line_no): (r.shop_id, list(r.reasons), r.raw_date, r.raw_amount)
           for r in shops.quarantine_bad_lines(spark, data_dir).collect()}
    want = {(u, n): (s, list(rs), d, a) for u, n, s, rs, d, a in run_sql(data_dir, shops_sql.QUARANTINE_SQL)}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_current_lines_equal_plain_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {(r.upload_id, r.line_no): tuple(r) for r in shops.merge_reuploaded_files(spark, data_dir).collect()}
    want = {(r[0], r[1]): tuple(r) for r in run_sql(data_dir, shops_sql.CURRENT_LINES_SQL)}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_upload_quality_equals_plain_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {r.upload_id: tuple(r) for r in shops.upload_quality_report(spark, data_dir).collect()}
    want = {r[0]: tuple(r) for r in run_sql(data_dir, shops_sql.UPLOAD_QUALITY_SQL)}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_late_uploads_equal_plain_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {(r.shop_id, r.month): tuple(r) for r in shops.late_upload_report(spark, data_dir).collect()}
    want = {(r[0], r[1]): tuple(r) for r in run_sql(data_dir, shops_sql.LATE_UPLOADS_SQL)}
    assert got == want


@pytest.mark.parametrize("job,sql,keys", [
    (shops.monthly_avg_order, shops_sql.MONTHLY_AVG_ORDER_SQL, 2),
    (shops.quarterly_revenue, shops_sql.QUARTERLY_REVENUE_SQL, 2),
    (shops.product_revenue, shops_sql.PRODUCT_REVENUE_SQL, 2),
    (shops.period_coverage, shops_sql.PERIOD_COVERAGE_SQL, 1),
    (shops.revenue_delta, shops_sql.REVENUE_DELTA_SQL, 1),
])
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_clean_aggregates_equal_plain_sql(spark, data_root, job, sql, keys, folder):
    data_dir = os.path.join(data_root, folder)
    got = {tuple(r)[:keys]: tuple(r) for r in job(spark, data_dir).collect()}
    want = {tuple(r)[:keys]: tuple(r) for r in run_sql(data_dir, sql)}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_clean_table_equals_plain_sql(spark, data_root, folder):
    from collections import Counter
    data_dir = os.path.join(data_root, folder)
    got = Counter(tuple(r) for r in shops.clean_shop_orders(spark, data_dir).collect())
    want = Counter(tuple(r) for r in run_sql(data_dir, shops_sql.CLEAN_SHOP_ORDERS_SQL))
    assert got == want


@pytest.mark.parametrize("job,sql,keys", [
    (shops.monthly_revenue_trend, shops_sql.MONTHLY_REVENUE_TREND_SQL, 2),
    (shops.weekday_revenue, shops_sql.WEEKDAY_REVENUE_SQL, 2),
    (shops.mom_growth, shops_sql.MOM_GROWTH_SQL, 2),
    (shops.best_worst_month, shops_sql.BEST_WORST_MONTH_SQL, 1),
    (shops.top_products, shops_sql.TOP_PRODUCTS_SQL, 2),
    (shops.peak_month_flags, shops_sql.PEAK_MONTH_FLAGS_SQL, 2),
    (shops.linear_trend_fit, shops_sql.LINEAR_TREND_SQL, 1),
    (shops.bottom_products, shops_sql.BOTTOM_PRODUCTS_SQL, 2),
    (shops.top_categories, shops_sql.TOP_CATEGORIES_SQL, 2),
    (shops.best_product, shops_sql.BEST_PRODUCT_SQL, 1),
    (shops.most_frequent_product, shops_sql.MOST_FREQUENT_PRODUCT_SQL, 1),
    (shops.duplicate_line_report, shops_sql.DUPLICATE_LINES_SQL, 1),
    (shops.category_month_matrix, shops_sql.CATEGORY_MONTH_MATRIX_SQL, 3),
    (shops.recent_weekday_revenue, shops_sql.RECENT_WEEKDAY_REVENUE_SQL, 3),
    (shops.product_monthly_trend, shops_sql.PRODUCT_MONTHLY_TREND_SQL, 3),
    (shops.avg_order_delta, shops_sql.AVG_ORDER_DELTA_SQL, 1),
    (shops.revenue_median_fill, shops_sql.REVENUE_MEDIAN_FILL_SQL, 1),
])
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_series_equal_plain_sql(spark, data_root, job, sql, keys, folder):
    data_dir = os.path.join(data_root, folder)
    got = {tuple(r)[:keys]: tuple(r) for r in job(spark, data_dir).collect()}
    want = {tuple(r)[:keys]: tuple(r) for r in run_sql(data_dir, sql)}
    assert got.keys() == want.keys()
    for k in want:
        for g, w in zip(got[k], want[k]):
            assert g == (pytest.approx(w, rel=1e-9) if isinstance(w, float) else w), k
