"""Dashboard jobs over every shop's raw till-export lines.

Input tables: ``shop_orders`` (one row per received file line, possibly replayed),
``upload_files`` (one row per received file) and ``shops``. The clean sales are read from the tables that
``sales_tables`` keeps; everything downstream reduces them to per-shop series with one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.aggregates import money_sum
from tillsight.functions.parsing import MIXED_DATE_FORMATS, coerce_quantity, parse_first_format, parse_money, strip_ws
from tillsight.functions.calendar import month_label
from tillsight.functions.dates import read_any_date
from tillsight.operators import forecast as fc
from tillsight.operators import products as pr
from tillsight.operators import rankings as rk
from tillsight.operators import trends as tr
from tillsight.operators.baskets import bought_together
from tillsight.operators.cells import sales_cells
from tillsight.operators.cleaning import distinct_sales, fill_and_fence, revenue_stats
from tillsight.operators.joins import join_keys
from tillsight.operators.insights import business_snapshot, chat_contexts as build_chat_contexts, snapshot_json
from tillsight.operators.insights import current_insights, insight_requests as build_requests, parse_replies
from tillsight.operators.kpis import kpi_cards
from tillsight.operators.regional import norm_place
from tillsight.operators.overlaps import overlapping_uploads as find_overlaps
from tillsight.operators.revisions import month_revisions
from tillsight.operators.staging import distinct_lines, rejection_reasons, stage_lines
from tillsight.plans.sales_tables import clean_sales, current_lines, tables_dir
from tillsight.sources.tables import read_table
from tillsight.sources.versions import replace_table

SHOP = ["shop_id"]


# ---------------------------------------------------------------- staging

def staged_lines(spark: SparkSession, data_dir: str, with_files: bool = True) -> DataFrame:
    """Every distinct received line, typed (see ``operators.staging``)."""
    files = read_table(spark, data_dir, "upload_files") if with_files else None
    return stage_lines(read_table(spark, data_dir, "shop_orders"), files)


def merge_reuploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the current version of each shop file; re-uploads replace earlier versions."""
    return current_lines(spark, data_dir).select(
        "upload_id", "line_no", "shop_id", "file_name", "order_ts", "product", "quantity", "revenue", "store")


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's date under the one pattern that best fits its file."""
    return staged_lines(spark, data_dir, with_files=False).select("upload_id", "line_no", "date_format", "order_ts")


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's date under the first pattern that fits that value alone."""
    lines = distinct_lines(read_table(spark, data_dir, "shop_orders"))
    ts, fmt = parse_first_format(strip_ws(F.col("order_date")), MIXED_DATE_FORMATS)
    return lines.select("upload_id", "line_no", fmt.alias("matched_format"), ts.alias("order_ts"))


def parse_line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money text to numbers with the dashboard's stripping rule."""
    lines = distinct_lines(read_table(spark, data_dir, "shop_orders"))
    return lines.select("upload_id", "line_no", F.col("total_sales").alias("raw_amount"),
                        parse_money(F.col("total_sales")).alias("revenue"))


def coerce_quantity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity text to numbers; unreadable values are 0."""
    lines = distinct_lines(read_table(spark, data_dir, "shop_orders"))
    return lines.select("upload_id", "line_no", F.col("qty").alias("raw_qty"),
                        coerce_quantity(F.col("qty")).alias("quantity"))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose date or amount cannot be read, with the reasons in a fixed order; kept as ``quarantined_lines``."""
    staged = rejection_reasons(staged_lines(spark, data_dir, with_files=False))
    return replace_table(staged.filter(F.size("reasons") > 0).select(
        "upload_id", "line_no", "shop_id", "reasons", "raw_date", "raw_amount"),
        f"{tables_dir(spark, data_dir)}/quarantined_lines")


def accepted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complement of the quarantine: lines whose date and amount can both be read."""
    staged = rejection_reasons(staged_lines(spark, data_dir))
    return staged.filter(F.size("reasons") == 0).drop("reasons")


def upload_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per received file: rows, distinct lines, replays, unreadable dates/amounts, repeated sales."""
    raw = read_table(spark, data_dir, "shop_orders")
    files = read_table(spark, data_dir, "upload_files")
    received = raw.groupBy("upload_id").agg(F.count(F.lit(1)).alias("received_rows"))
    staged = rejection_reasons(stage_lines(raw, None))
    per_line = staged.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.array_contains("reasons", "missing_date") | F.array_contains("reasons", "bad_date"))
        .alias("bad_dates"),
        F.count_if(F.array_contains("reasons", "missing_amount") | F.array_contains("reasons", "bad_amount"))
        .alias("bad_amounts"),
        F.first("date_format", ignorenulls=True).alias("date_format"),
    )
    tuples = ["bill_no", "raw_date", "product", "category", "raw_qty", "unit_price", "raw_amount", "store"]
    # Distinct value tuples per file; nulls compare equal in a grouping.
    distinct_sales = staged.groupBy("upload_id", *tuples).agg(F.lit(1).alias("_one")).groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("_tuples"))
    zero = F.lit(0).cast("bigint")
    return (
        files.select("upload_id", "shop_id", "file_name")
        .join(received, "upload_id", "left").join(per_line, "upload_id", "left").join(distinct_sales, "upload_id", "left")
        .select(
            "upload_id", "shop_id", "file_name",
            F.coalesce("received_rows", zero).alias("received_rows"),
            F.coalesce("lines", zero).alias("lines"),
            (F.coalesce("received_rows", zero) - F.coalesce("lines", zero)).alias("replays"),
            F.coalesce("bad_dates", zero).alias("bad_dates"),
            F.coalesce("bad_amounts", zero).alias("bad_amounts"),
            (F.coalesce("lines", zero) - F.coalesce("_tuples", zero)).alias("repeated_lines"),
            "date_format",
        )
    )


def late_upload_report(spark: SparkSession, data_dir: str, grace_days: int = 35) -> DataFrame:
    """Per shop and month, lines received more than ``grace_days`` after the month closed."""
    staged = staged_lines(spark, data_dir, with_files=False).filter(F.col("order_ts").isNotNull())
    month_end = F.add_months(F.trunc(F.col("order_ts"), "month"), 1).cast("timestamp_ntz")
    delay_us = F.timestamp_diff("MICROSECOND", month_end, F.col("ingested_at"))
    late = delay_us > F.lit(grace_days * 86400 * 1_000_000)
    per = staged.select("shop_id", month_label(F.col("order_ts")).alias("month"), late.alias("_late"),
                        F.floor(delay_us / F.lit(86400 * 1_000_000)).alias("_days"))
    return per.groupBy("shop_id", "month").agg(
        F.count_if("_late").alias("late_lines"), F.count(F.lit(1)).alias("all_lines"),
        F.max(F.when(F.col("_late"), F.col("_days"))).cast("bigint").alias("max_delay_days"),
    ).filter(F.col("late_lines") > 0)


def overlapping_uploads(spark: SparkSession, data_dir: str, min_share: float = 0.5) -> DataFrame:
    """Pairs of a shop's files that repeat each other's sales, also under other names and after re-uploads."""
    return find_overlaps(staged_lines(spark, data_dir, with_files=False), read_table(spark, data_dir, "upload_files"), min_share)


# ---------------------------------------------------------------- cleaning

def clean_shop_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, filled, fenced, deduplicated sales lines of every shop with calendar columns."""
    return clean_sales(spark, data_dir)


def _dated_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_lines(spark, data_dir).filter(F.col("order_ts").isNotNull())


def revenue_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop: dated lines, the exact median used to fill missing revenue, lines filled."""
    return revenue_stats(_dated_current(spark, data_dir), SHOP).select("shop_id", "dated_lines", "median", "filled")


def revenue_outlier_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop: quartiles of filled revenue, the fence Q3 + 5·IQR and how many lines it removes."""
    dated = _dated_current(spark, data_dir)
    stats = revenue_stats(dated, SHOP).where(F.col("q1").isNotNull())
    kept = fill_and_fence(dated, stats, SHOP).groupBy("shop_id").agg(F.count(F.lit(1)).alias("kept"))
    return join_keys(stats, kept, SHOP, "left").select(
        "shop_id", "q1", "q3", "fence", (F.col("dated_lines") - F.coalesce("kept", F.lit(0))).alias("removed"))


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop: lines surviving the fence, rows after collapsing duplicates, and the difference."""
    dated = _dated_current(spark, data_dir)
    kept = fill_and_fence(dated, revenue_stats(dated, SHOP), SHOP)
    before = kept.groupBy("shop_id").agg(F.count(F.lit(1)).alias("lines_before"))
    after = distinct_sales(kept).groupBy("shop_id").agg(F.count(F.lit(1)).alias("lines_after"))
    return before.join(after, "shop_id").withColumn("duplicates", F.col("lines_before") - F.col("lines_after"))


def clean_preview(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    """The first ``n`` clean lines of each shop by date, then product, category, quantity, revenue, store."""
    from pyspark.sql import Window
    cols = ["order_ts", "product", "category", "quantity", "revenue", "store"]
    w = Window.partitionBy("shop_id").orderBy(*[F.col(c).asc_nulls_first() for c in cols])
    return clean_sales(spark, data_dir).withColumn("rank", F.row_number().over(w)).filter(
        F.col("rank") <= n).select("shop_id", "rank", *cols)


# ---------------------------------------------------------------- series

def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per shop and observed month with a trailing three-month average."""
    series = tr.monthly_series(clean_sales(spark, data_dir), SHOP)
    return tr.moving_average(series, SHOP).select("shop_id", "month", "revenue", "ma3", "lines")


def _series(spark, data_dir):
    return tr.monthly_series(clean_sales(spark, data_dir), SHOP)


def monthly_avg_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.monthly_avg_order(clean_sales(spark, data_dir), SHOP)


def weekday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.weekday_revenue(clean_sales(spark, data_dir), SHOP, dense=True)


def quarterly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.quarterly_revenue(clean_sales(spark, data_dir), SHOP)


def category_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.category_month_matrix(clean_sales(spark, data_dir), SHOP)


def recent_weekday_revenue(spark: SparkSession, data_dir: str, months: int = 6) -> DataFrame:
    return tr.recent_weekday_revenue(clean_sales(spark, data_dir), SHOP, months)


def product_monthly_trend(spark: SparkSession, data_dir: str, products=None) -> DataFrame:
    """Monthly revenue and three-month average of each product; ``products`` filters the output."""
    clean = clean_sales(spark, data_dir).filter(F.col("product").isNotNull())
    series = tr.moving_average(tr.monthly_series(clean, ["shop_id", "product"]), ["shop_id", "product"])
    out = series.select("shop_id", "product", "month", "revenue", "ma3")
    return out.filter(F.col("product").isin(list(products))) if products is not None else out


def product_weekday_profile(spark: SparkSession, data_dir: str, products=None) -> DataFrame:
    """Revenue of each product by weekday, seven rows per product."""
    clean = clean_sales(spark, data_dir).filter(F.col("product").isNotNull())
    out = tr.weekday_revenue(clean, ["shop_id", "product"], dense=True).select(
        "shop_id", "product", "weekday", "day_no", "revenue")
    return out.filter(F.col("product").isin(list(products))) if products is not None else out


def store_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.store_month_revenue(clean_sales(spark, data_dir), SHOP)


def period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.period_coverage(clean_sales(spark, data_dir), SHOP)


def peak_month_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.peak_month_flags(_series(spark, data_dir), SHOP)


def revenue_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.last_delta(_series(spark, data_dir), SHOP)


def avg_order_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.last_delta(tr.monthly_avg_order(clean_sales(spark, data_dir), SHOP), SHOP, "avg_order")


def mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.mom_growth(_series(spark, data_dir), SHOP)


def growth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.growth_summary(tr.mom_growth(_series(spark, data_dir), SHOP), SHOP)


# ---------------------------------------------------------------- rankings

def _products(spark, data_dir):
    return rk.product_revenue(clean_sales(spark, data_dir), SHOP)


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return _products(spark, data_dir)


def top_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return rk.top_products(_products(spark, data_dir), SHOP, n)


def bottom_products(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return rk.bottom_products(_products(spark, data_dir), SHOP, n)


def top_categories(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    return rk.top_categories(rk.category_revenue(clean_sales(spark, data_dir), SHOP), SHOP, n)


def top_product_share(spark: SparkSession, data_dir: str, n: int = 7) -> DataFrame:
    return rk.top_product_share(_products(spark, data_dir), SHOP, n)


def product_vs_all(spark: SparkSession, data_dir: str, products=None) -> DataFrame:
    return rk.product_vs_all(_products(spark, data_dir), SHOP, products)


def best_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.best_product(_products(spark, data_dir), SHOP)


def most_frequent_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.most_frequent_product(_products(spark, data_dir), SHOP)


def best_worst_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.best_worst_month(_series(spark, data_dir), SHOP)


def best_worst_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    days = tr.weekday_revenue(clean_sales(spark, data_dir), SHOP, dense=False)
    return rk.best_worst_weekday(days, SHOP)


# ---------------------------------------------------------------- forecast

def linear_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.linear_trend(_series(spark, data_dir), SHOP)


def seasonal_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.seasonal_residuals(_series(spark, data_dir), SHOP)


def shop_revenue_forecast(spark: SparkSession, data_dir: str, periods: int = 3) -> DataFrame:
    return fc.revenue_forecast(_series(spark, data_dir), SHOP, periods)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.forecast_backtest(_series(spark, data_dir), SHOP)


# ---------------------------------------------------------------- cards and snapshots

def shop_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi_cards(sales_cells(clean_sales(spark, data_dir), SHOP), SHOP)


def business_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON business snapshot per shop."""
    snapshots = business_snapshot(sales_cells(clean_sales(spark, data_dir), SHOP), SHOP)
    return snapshots.select("shop_id", snapshot_json(F.col("snap")).alias("snapshot"))


def insight_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One chat request (system + user message with the snapshot) per shop, kept as ``insight_requests`` for the caller."""
    return replace_table(build_requests(business_snapshots(spark, data_dir), SHOP),
                         f"{tables_dir(spark, data_dir)}/insight_requests")


def chat_contexts(spark: SparkSession, data_dir: str, keep: int = 10) -> DataFrame:
    """Message lists for waiting chat questions: context, last ``keep`` messages, the question."""
    snaps = business_snapshot(sales_cells(clean_sales(spark, data_dir), SHOP), SHOP, periods=0).select(
        "shop_id", snapshot_json(F.col("snap")).alias("context"))
    return build_chat_contexts(read_table(spark, data_dir, "chat_turns"),
                               read_table(spark, data_dir, "chat_questions"), snaps, keep)


def parse_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insight records from stored model response bodies, one per reply."""
    replies = read_table(spark, data_dir, "model_replies").dropDuplicates(["reply_id"])
    return parse_replies(replies)


def current_shop_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written insight that each shop's page shows now."""
    replies = read_table(spark, data_dir, "model_replies").dropDuplicates(["reply_id"])
    return current_insights(read_table(spark, data_dir, "shops"), parse_replies(replies, keep=["requested_at"]))


def insight_refresh_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shops whose written insight is missing, failed or older than their newest sales."""
    asked = clean_sales(spark, data_dir).select("shop_id").distinct()
    replies = read_table(spark, data_dir, "model_replies").dropDuplicates(["reply_id"])
    current = current_insights(asked, parse_replies(replies, keep=["requested_at"]))
    newest = read_table(spark, data_dir, "shop_orders").groupBy("shop_id").agg(F.max("ingested_at").alias("data_at"))
    reason = (F.when(F.col("ok").isNull(), "missing").when(~F.col("ok"), "failed")
              .when(F.col("requested_at") < F.col("data_at"), "outdated"))
    return current.join(newest, "shop_id").select(
        "shop_id", reason.alias("reason"), "data_at", F.col("requested_at").alias("insight_at")).where("reason is not null")


def month_revenue_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change that a file made to a shop's month, in the order in which files came."""
    return month_revisions(staged_lines(spark, data_dir), read_table(spark, data_dir, "upload_files"))


def mistyped_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose amount is not quantity times unit price by more than rounding, and how many times too large it is."""
    lines = current_lines(spark, data_dir).withColumn("unit_price", parse_money(F.col("unit_price")))
    expected, amount = F.col("quantity") * F.col("unit_price"), F.abs("revenue")
    off = F.abs(amount - expected) > 0.01 * F.col("quantity") + 0.005
    return lines.where((F.col("quantity") > 0) & (F.col("unit_price") > 0) & off).select(
        "upload_id", "line_no", "shop_id", "raw_amount", "revenue", "quantity", "unit_price", expected.alias("expected"),
        F.try_divide(amount, expected).alias("factor"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products on the same bills of each shop, and how much more often than by chance."""
    return bought_together(current_lines(spark, data_dir))


def product_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product of all shops, however they spell it."""
    return pr.product_catalogue(clean_sales(spark, data_dir))


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products moved each shop's revenue in its last month, through units sold or price."""
    return pr.change_drivers(clean_sales(spark, data_dir))


def trend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products, categories and shops that keep rising or falling, and since when."""
    return pr.trend_alerts(clean_sales(spark, data_dir))


def read_any_date_notation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's date in whatever notation its shop uses."""
    lines = distinct_lines(read_table(spark, data_dir, "shop_orders")).select("upload_id", "line_no", "order_date")
    return read_any_date(lines, "upload_id", "order_date").select("upload_id", "line_no", "day_first", "order_ts")


def declining_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shops whose revenue fell in their last observed month, with zone and size."""
    clean = clean_sales(spark, data_dir)
    delta = tr.last_delta(tr.monthly_series(clean, SHOP), SHOP).filter(F.col("direction") == "down")
    total = clean.groupBy("shop_id").agg(money_sum("revenue").alias("total_revenue"))
    shops = read_table(spark, data_dir, "shops").select(
        "shop_id", F.trim("shop_name").alias("shop_name"), norm_place(F.col("zone")).alias("zone")).dropDuplicates(["shop_id"])
    return delta.join(total, "shop_id").join(shops, "shop_id", "left").select(
        "shop_id", "shop_name", "zone", "last_month", "last", "pct", "total_revenue")


# ---------------------------------------------------------------- regional views

def _located(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillsight.operators.regional import with_location
    return with_location(clean_sales(spark, data_dir), read_table(spark, data_dir, "shops"))


def zone_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales rolled up to zone, state and city per month."""
    from tillsight.operators.regional import zone_monthly_revenue as rollup
    return rollup(_located(spark, data_dir))


def zone_revenue_forecast(spark: SparkSession, data_dir: str, periods: int = 3) -> DataFrame:
    """The dashboard forecast per zone of shops."""
    series = tr.monthly_series(_located(spark, data_dir), ["zone"])
    return fc.revenue_forecast(series, ["zone"], periods)


def zone_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillsight.operators.regional import zone_kpi_summary as kpis
    return kpis(_located(spark, data_dir))


def category_share_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillsight.operators.regional import category_share_by_zone as shares
    return shares(_located(spark, data_dir))


# ---------------------------------------------------------------- approximate statistics

def approx_revenue_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop: sketch quartiles of filled revenue and the fence they give, with bounded memory."""
    from tillsight.operators.approx import approx_quantiles
    dated = _dated_current(spark, data_dir)
    fill = revenue_stats(dated, SHOP).select("shop_id", "median")
    filled = dated.join(fill, "shop_id", "left").select(
        "shop_id", F.coalesce(F.col("revenue"), F.col("median")).alias("revenue"))
    q = approx_quantiles(filled, SHOP, "revenue", [0.25, 0.5, 0.75]).select(
        "shop_id", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    q = q.withColumn("fence", F.col("q3") + 5 * (F.col("q3") - F.col("q1")))
    removed = filled.join(q.select("shop_id", "fence"), "shop_id").groupBy("shop_id").agg(
        F.count_if(F.col("revenue") > F.col("fence")).alias("removed"))
    return q.join(removed, "shop_id", "left").select("shop_id", "q1", "median", "q3", "fence",
                                                     F.coalesce("removed", F.lit(0)).alias("removed"))


def approx_distinct_products_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillsight.operators.approx import approx_distinct_monthly
    return approx_distinct_monthly(clean_sales(spark, data_dir), SHOP)


def approx_monthly_median_order(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillsight.operators.approx import approx_monthly_median
    return approx_monthly_median(clean_sales(spark, data_dir), SHOP)


def approx_top_products_all_shops(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Products on the most clean lines across all shops."""
    from tillsight.operators.approx import frequent_items
    return frequent_items(clean_sales(spark, data_dir), "product", k).select(
        "rank", F.col("item").alias("product"), F.col("n").alias("est_lines"))


# ---------------------------------------------------------------- export

EXPORT_COLUMNS = ["shop_id", "order_ts", "product", "category", "quantity", "revenue", "store", "month", "weekday"]


def export_clean_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each shop's clean table as BOM-prefixed UTF-8 CSV; return the rows in file order."""
    from tillsight.session import state_dir
    from tillsight.sources.files import export_csv
    rows = clean_sales(spark, data_dir).select(*EXPORT_COLUMNS)
    export_csv(rows, out_dir or state_dir(spark, "export-clean-csv"), "shop_id", "order_ts")
    return rows.orderBy("shop_id", "order_ts")
