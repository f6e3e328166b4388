"""CSV files in and out: the export sink for download and a reader for exported or user CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampNTZType, TimestampType

from tillsight.functions.parsing import MISSING_TOKENS

BOM = "﻿"


def decimal_text(c: Column) -> Column:
    """A number as plain decimal text without trailing zeros ('1234.5', '3'); one that 20 digits before
    and 18 after the point cannot hold keeps its exponent, so that every number reads back as it was."""
    plain = F.rtrim(F.rtrim(c.try_cast("decimal(38,18)").cast("string"), F.lit("0")), F.lit("."))
    return F.when(plain.try_cast("double") == c.cast("double"), plain).otherwise(c.cast("string"))


def as_text(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every column as display text: timestamps 'yyyy-MM-dd HH:mm:ss', numbers in decimal form."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in keep:
            cols.append(c)
        elif isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            cols.append(F.date_format(c, "yyyy-MM-dd HH:mm:ss").alias(f.name))
        elif isinstance(f.dataType, NumericType):
            cols.append(decimal_text(c).alias(f.name))
        else:
            cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


def export_csv(df: DataFrame, path: str, by: str = "shop_id", order: str = "order_ts") -> None:
    """Write one CSV folder per ``by`` value, rows in ``order``, header first, U+FEFF before the
    first header name.

    Range partitioning on (by, order) spreads a very large shop over several ordered files
    instead of one task, and files of a folder read in name order keep the row order. Values become text after
    that, once, as the search for the ranges reads all rows too.
    """
    text = as_text(df.repartitionByRange(by, order).sortWithinPartitions(by, order), keep=[by])
    first = [c for c in text.columns if c != by][0]
    (text.withColumnRenamed(first, BOM + first)
     .write.partitionBy(by).option("header", True).option("escape", '"').option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .mode("errorifexists").csv(path))


def read_csv(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """CSV with a header, every value as text; empty cells and NA-style tokens become null and
    a leading byte-order mark is dropped from the first header name."""
    df = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
          .option("encoding", encoding).csv(path))
    names = [n[1:] if i == 0 and n.startswith(BOM) else n for i, n in enumerate(df.columns)]
    df = df.toDF(*[n.strip() for n in names])
    return df.select(*[F.when(~F.col(f"`{c}`").isin(*MISSING_TOKENS) & (F.col(f"`{c}`") != ""), F.col(f"`{c}`"))
                       .alias(c) for c in df.columns])
