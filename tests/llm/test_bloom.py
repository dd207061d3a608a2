from pyspark.sql import functions as F

from dealertally.llm.bloom import bloom_might_contain
from dealertally.sources.scratch import ScratchFolder


def test_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(50_000).select(F.xxhash64("id").alias("key"))
    with ScratchFolder(spark) as scratch:
        matches = spark.range(1_000_000).where(
            bloom_might_contain(F.xxhash64("id"), keys.union(keys), scratch)
        )
        true_pos, false_pos = matches.agg(
            F.count_if(F.col("id") < 50_000), F.count_if(F.col("id") >= 50_000)
        ).first()
    assert true_pos == 50_000 and false_pos < 200
