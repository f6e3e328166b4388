"""Session helpers: where reliable intermediate results and job state are written.

Intermediate tables are written as Parquet into the shared folder named by
``spark.checkpoint.dir``, so a lost executor costs a re-read, not a recomputation of the
whole upstream plan, and later steps read only the columns they need. On a cluster that setting must name shared
storage; only a local-mode session without it gets a private scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` when needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="tillsight-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def state_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a stateful job, under the checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{job}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder and continue from the written copy.

    Spark knows the copy's size, so joins with it are broadcast when it is small. The copy is
    deleted when the application ends.
    """
    spark = df.sparkSession
    path = state_dir(spark, "table")
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
