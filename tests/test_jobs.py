"""Jobs over the small warehouse tables, checked against brute-force DuckDB queries and invariants."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tillsight.plans import incremental, shops
from tillsight.streaming.monthly import monthly_changes, monthly_totals, start_monthly_revenue
from tillsight.streaming.replies import start_reply_parsing
from tillsight.streaming.staging import staged_lines
from tillsight.sources.tables import read_table


def duck(small_dir, sql):
    con = duckdb.connect()
    for t in ("shop_orders", "upload_files", "shops", "model_replies"):
        con.execute(f"create view {t} as select * from read_parquet('{os.path.join(small_dir, t)}.parquet')")
    return con.execute(sql).fetchall()


def test_line_revenue_matches_duckdb(spark, small_dir):
    got = {(r.upload_id, r.line_no): r.revenue for r in shops.parse_line_revenue(spark, small_dir).collect()}
    want = duck(small_dir, r"""
        select distinct upload_id, line_no,
          case when regexp_matches(regexp_replace(total_sales, '[^0-9.\-]', '', 'g'), '^-?([0-9]+\.?[0-9]*|\.[0-9]+)$')
               then cast(regexp_replace(total_sales, '[^0-9.\-]', '', 'g') as double) end
        from shop_orders""")
    assert len(got) == len(want)
    assert all(got[(u, n)] == v for u, n, v in want)


def test_clean_table_invariants(spark, small_dir):
    clean = shops.clean_shop_orders(spark, small_dir).cache()
    assert clean.filter(F.col("order_ts").isNull() | F.col("revenue").isNull()).count() == 0
    assert clean.count() == clean.distinct().count()
    fence = {r.shop_id: r.fence for r in shops.revenue_outlier_fence(spark, small_dir).collect()}
    worst = {r.shop_id: r.m for r in clean.groupBy("shop_id").agg(F.max("revenue").alias("m")).collect()}
    assert all(worst[s] <= fence[s] for s in worst)
    dup = {r.shop_id: r for r in shops.duplicate_line_report(spark, small_dir).collect()}
    rows = {r.shop_id: r["count"] for r in clean.groupBy("shop_id").count().collect()}
    assert all(dup[s].lines_after == rows[s] for s in rows)


def test_series_add_up(spark, small_dir):
    months = shops.monthly_revenue_trend(spark, small_dir).groupBy("shop_id").agg(F.sum("revenue").alias("m"))
    days = shops.weekday_revenue(spark, small_dir).groupBy("shop_id").agg(F.sum("revenue").alias("d"),
                                                                        F.count(F.lit(1)).alias("n"))
    quarters = shops.quarterly_revenue(spark, small_dir).groupBy("shop_id").agg(F.sum("revenue").alias("q"))
    for r in months.join(days, "shop_id").join(quarters, "shop_id").collect():
        assert r.n == 7
        assert r.m == pytest.approx(r.d) and r.m == pytest.approx(r.q)


def test_median_fill_matches_duckdb(spark, small_dir):
    got = {r.shop_id: (r.dated_lines, r.median, r.filled) for r in shops.revenue_median_fill(spark, small_dir).collect()}
    staged = shops.current_lines(spark, small_dir).filter(F.col("order_ts").isNotNull()).select("shop_id", "revenue")
    rows = staged.collect()
    con = duckdb.connect()
    con.execute("create table t (shop_id bigint, revenue double)")
    con.executemany("insert into t values (?, ?)", [(r.shop_id, r.revenue) for r in rows])
    want = con.execute("select shop_id, count(*), quantile_cont(revenue, 0.5), count(*) - count(revenue) "
                       "from t group by shop_id").fetchall()
    assert {s: (n, pytest.approx(m), f) for s, n, m, f in want} == got


def test_top_products_ties_and_ranks(spark, small_dir):
    top = shops.top_products(spark, small_dir).collect()
    by_shop = {}
    for r in top:
        by_shop.setdefault(r.shop_id, []).append(r)
    for rows in by_shop.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert all((a.revenue, b.product) >= (b.revenue, a.product) for a, b in zip(rows, rows[1:]))


def test_snapshot_fields_equal_operators(spark, small_dir):
    import json
    snaps = {r.shop_id: json.loads(r.snapshot) for r in shops.business_snapshots(spark, small_dir).collect()}
    cards = {r.shop_id: r for r in shops.shop_kpi_cards(spark, small_dir).collect()}
    for shop_id, snap in snaps.items():
        assert snap["total_orders"] == cards[shop_id].orders
        assert snap["total_revenue"] == pytest.approx(round(cards[shop_id].total_revenue, 2))
        assert len(snap.get("forecast", [])) in (0, 3)
        assert sum(snap["monthly_revenue"].values()) == pytest.approx(snap["total_revenue"], abs=0.01 * 40)


def test_staging_loses_and_doubles_nothing(spark, small_dir, tmp_path):
    """Files out of time order, uploads split over batches, a late replay and a restart give what one run gives."""
    orders = read_table(spark, small_dir, "shop_orders")
    source, sink, checkpoint = (str(tmp_path / x) for x in ("source.parquet", "sink", "checkpoint"))

    def run():
        start_monthly_revenue(spark, source, orders.schema, sink, checkpoint, files_per_batch=1).awaitTermination()

    late_first = orders.orderBy(F.col("ingested_at").desc())
    late_first.where("line_no % 2 = 0").coalesce(1).write.parquet(source)
    run()
    late_first.where("line_no % 2 = 1").coalesce(1).write.mode("append").parquet(source)
    orders.where("line_no < 5").coalesce(1).write.mode("append").parquet(source)
    run()
    one_shot = incremental.load_new_uploads(spark, small_dir)
    staged = staged_lines(spark, sink)
    columns = [c for c in staged.columns if c != "file_name"]
    assert staged.count() == orders.select("upload_id", "line_no").distinct().count()
    assert staged.select(columns).exceptAll(one_shot.select(columns)).isEmpty()
    totals = {(r.shop_id, r.month): (r.revenue, r.lines) for r in monthly_totals(spark, sink).collect()}
    last = {}
    for r in monthly_changes(spark, sink).orderBy("batch_id").collect():
        last[r.shop_id, r.month] = (r.revenue, r.lines)
    assert {k: v for k, v in last.items() if v[1]} == totals


def test_the_feed_tells_when_a_month_loses_its_lines(spark, tmp_path):
    """Later lines show that a file's dates are day first, so its first line moves from March to April."""
    def send(dates, first):
        rows = [(1, 7, first + i, d, "10", dt.datetime(2024, 5, 1)) for i, d in enumerate(dates)]
        fields = "upload_id long, shop_id long, line_no long, order_date string, total_sales string, ingested_at timestamp_ntz"
        empty = [F.lit(None).cast("string").alias(c) for c in ("bill_no", "product", "category", "qty", "unit_price", "store")]
        lines = spark.createDataFrame(rows, fields).select("*", *empty)
        lines.coalesce(1).write.mode("append").parquet(f"{tmp_path}/in.parquet")
        start_monthly_revenue(spark, f"{tmp_path}/in.parquet", lines.schema, f"{tmp_path}/sink",
                              f"{tmp_path}/checkpoint").awaitTermination()

    send(["03/04/2024"], 1)
    send(["13/04/2024", "14/04/2024"], 2)
    feed = [tuple(r) for r in monthly_changes(spark, f"{tmp_path}/sink").orderBy("batch_id", "month").collect()]
    assert feed == [(0, 7, "2024-03", 10.0, 1), (1, 7, "2024-03", 0.0, 0), (1, 7, "2024-04", 30.0, 3)]
    assert [tuple(r) for r in monthly_totals(spark, f"{tmp_path}/sink").collect()] == [(7, "2024-04", 30.0, 3)]


def test_a_reply_delivered_again_is_written_once(spark, small_dir, tmp_path):
    replies = read_table(spark, small_dir, "model_replies")
    for _ in range(2):
        replies.coalesce(1).write.mode("append").parquet(f"{tmp_path}/in.parquet")
        start_reply_parsing(spark, f"{tmp_path}/in.parquet", replies.schema, f"{tmp_path}/out",
                            f"{tmp_path}/checkpoint").awaitTermination()
    written = spark.read.parquet(f"{tmp_path}/out")
    assert written.count() == replies.select("reply_id").distinct().count()


def test_stream_totals_match_batch(spark, small_dir):
    streamed = incremental.stream_monthly_revenue(spark, small_dir)
    staged = shops.staged_lines(spark, small_dir, with_files=False).filter(
        F.col("order_ts").isNotNull() & F.col("revenue").isNotNull())
    batch = staged.groupBy("shop_id", F.date_format("order_ts", "yyyy-MM").alias("month")).agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("lines"))
    got = {(r.shop_id, r.month): (r.revenue, r.lines) for r in streamed.collect()}
    want = {(r.shop_id, r.month): (r.revenue, r.lines) for r in batch.collect()}
    assert got.keys() == want.keys()
    assert all(got[k][1] == want[k][1] and got[k][0] == pytest.approx(want[k][0]) for k in want)


def test_stream_replies_equal_batch(spark, small_dir):
    streamed = incremental.stream_parse_model_replies(spark, small_dir)
    batch = shops.parse_model_replies(spark, small_dir)
    assert streamed.count() == batch.count() == batch.select("reply_id").distinct().count()
    assert streamed.exceptAll(batch).count() == 0
