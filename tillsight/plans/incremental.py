"""Incremental and streaming jobs run to completion over the current tables.

State (stream checkpoints and sinks) goes to a new folder under the session's checkpoint folder for
every call, so each call is a complete, self-contained run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.session import state_dir
from tillsight.sources.tables import read_table, table_path
from tillsight.streaming.monthly import monthly_changes, monthly_totals, start_monthly_revenue
from tillsight.streaming.replies import parsed_replies, start_reply_parsing
from tillsight.streaming.staging import staged_lines, start_staging


def load_new_uploads(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """All order lines received so far, staged batch by batch, each line once."""
    state = state_dir(spark, "staged-uploads")
    start_staging(spark, table_path(data_dir, "shop_orders"), read_table(spark, data_dir, "shop_orders").schema,
                  f"{state}/sink", f"{state}/checkpoint", read_table(spark, data_dir, "upload_files"),
                  files_per_batch).awaitTermination()
    return staged_lines(spark, f"{state}/sink")


def run_monthly_stream(spark: SparkSession, data_dir: str) -> str:
    """Run the monthly revenue stream over the order lines and return its sink."""
    state = state_dir(spark, "stream-monthly-revenue")
    start_monthly_revenue(spark, table_path(data_dir, "shop_orders"), read_table(spark, data_dir, "shop_orders").schema,
                          f"{state}/sink", f"{state}/checkpoint").awaitTermination()
    return f"{state}/sink"


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running revenue per shop and month over the order-line stream, to its final state."""
    return monthly_totals(spark, run_monthly_stream(spark, data_dir))


def stream_monthly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The new totals of the (shop, month) rows that each micro-batch of the order-line stream changed."""
    return monthly_changes(spark, run_monthly_stream(spark, data_dir))


def stream_parse_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insight records parsed from the reply stream, one per reply id."""
    state = state_dir(spark, "stream-replies")
    start_reply_parsing(spark, table_path(data_dir, "model_replies"), read_table(spark, data_dir, "model_replies").schema,
                        f"{state}/out", f"{state}/checkpoint").awaitTermination()
    return parsed_replies(spark, f"{state}/out").select(
        "reply_id", "shop_id", "ok", "summary", "alerts", "positives", "recommendations", "forecast_note")
