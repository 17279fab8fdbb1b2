from __future__ import annotations

from pyspark.sql.functions import spark_partition_id

from tallyhouse.llm.totals import join_totals
from tests.support import collect_rows, settings
from tests.test_scale import LARGE_SCALE_SETTINGS


def test_skewed_join_key_is_split_across_partitions(spark):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        joined_df = join_totals(df, df.groupBy("key").count(), "key")
        rows = collect_rows(joined_df.withColumn("task", spark_partition_id()))
    partition_ids = [
        partition_id
        for key, _, count, partition_id in rows
        if (key, count) == (0, 20_000)
    ]
    assert len(partition_ids) == 20_000 and len(set(partition_ids)) > 1
