from pyspark.sql import functions as F

from tillsight.llm.texts import AT_ONCE, text_function


def test_texts_are_worked_on_in_pieces(spark):
    table = spark.range(0, 3 * AT_ONCE, 1, 1).select("id", F.when(F.col("id") % 7 > 0, F.col("id").cast("string")).alias("text"))
    seen = text_function(lambda: lambda texts: [{"text": t, "together": len(texts)} for t in texts], "text string, together int")
    rows = table.select("id", seen("text").alias("seen")).select("id", "seen.*").collect()
    assert [(r.id, r.text) for r in rows] == [(i, str(i) if i % 7 else "") for i in range(3 * AT_ONCE)]
    assert max(r.together for r in rows) <= AT_ONCE
