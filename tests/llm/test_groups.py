import pytest
from pyspark.sql import functions as F

from cinebias.llm.groups import id_groups


@pytest.mark.parametrize("ids", ["id", "if(id = 7, 1L << 62, id)", "((id % 3) << 40) | id", "if(id % 2 = 0, null, id)", "5L"])
def test_no_group_takes_most_documents(spark, ids):
    docs = spark.range(2000).select(F.expr(ids).alias("doc_id"), F.col("id").cast("string").alias("text"))
    sizes = [r["count"] for r in docs.groupBy(id_groups(docs, 2000, 100).alias("group")).count().collect()]
    assert sum(sizes) == 2000 and max(sizes) <= 220
