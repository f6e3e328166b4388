"""Model replies parsed as they are stored, one insight record per reply id.

Each micro-batch writes only replies that no earlier one wrote, into a folder of its own. A batch that runs
again after a stop overwrites that folder, so every reply is written once however often it is delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillsight.operators.insights import parse_replies
from tillsight.streaming.staging import as_pattern


def start_reply_parsing(spark: SparkSession, source: str, schema, out: str, checkpoint: str,
                        files_per_batch: int | None = None) -> StreamingQuery:
    """Parse all reply files now in ``source`` (a Parquet file or folder) that the checkpoint does not know."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        replies = batch.dropDuplicates(["reply_id"])
        if batch_id:
            known = batch.sparkSession.read.parquet(out).where(F.col("batch_id") < batch_id).select("reply_id")
            replies = replies.join(known, "reply_id", "left_anti")
        parse_replies(replies).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return (reader.parquet(as_pattern(source)).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def parsed_replies(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).drop("batch_id")
