"""Tables that are rewritten from time to time, each time as a new version beside the earlier ones.

A version is a folder ``version=<time>`` under the table's folder. It counts once Spark has marked it complete,
so readers never see half a rewrite, a stopped job leaves the table as it was, and running it again is safe.
Earlier versions stay until their owner removes them.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def new_version() -> str:
    """A name that sorts after all earlier ones."""
    return f"t{time.time_ns():020d}"


def write_version(rows: DataFrame, table: str, version: str | None = None, partition_by: Sequence[str] = ()) -> str:
    version = version or new_version()
    rows.write.partitionBy(*partition_by).parquet(f"{table}/version={version}")
    return version


def latest_version(spark: SparkSession, table: str) -> str | None:
    """The newest complete version of a table, or None."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    found = hadoop.Path(f"{table}/version=*/_SUCCESS")
    complete = found.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(found) or []
    return max((f.getPath().getParent().getName().removeprefix("version=") for f in complete), default=None)


def read_latest(spark: SparkSession, table: str) -> DataFrame | None:
    version = latest_version(spark, table)
    return spark.read.parquet(f"{table}/version={version}") if version else None


def replace_table(rows: DataFrame, table: str) -> DataFrame:
    """Write ``rows`` as the table's new version and return what was written."""
    version = write_version(rows, table)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{table}/version={version}")


def files_mark(spark: SparkSession, path: str) -> str:
    """Changes whenever files are added to ``path``, removed from it or replaced."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark._jsc.hadoopConfiguration())
    files = system.getContentSummary(place)
    return f"{path} {files.getFileCount()} {files.getLength()} {system.getFileStatus(place).getModificationTime()}"
