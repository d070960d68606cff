from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyard.sources.snapshots import Snapshots
from tallyard.streaming.tables import UpsertTable
from tests.support import collect_rows


def test_large_table_stores_deltas_until_compaction_threshold(spark, out):
    def sum_counts(counts_df):
        return counts_df.groupBy("id").agg(F.sum("n").alias("n"))

    table, reader = (
        UpsertTable(spark, out, "id BIGINT, n BIGINT", sum_counts, small_bytes=0)
        for _ in range(2)
    )
    batch_sizes = [5000, 2, 5000, 1]
    for batch_id, size in enumerate(batch_sizes):
        for _ in range(2):
            table.apply(spark.range(size).withColumn("n", lit(1)), batch_id)
        expected = [
            (key, sum(key < size for size in batch_sizes[: batch_id + 1]))
            for key in range(5000)
        ]
        assert collect_rows(table.read()) == collect_rows(reader.read()) == expected
    assert Snapshots(spark, f"{out}/merged").versions() == [0, 3]
    assert Snapshots(spark, f"{out}/changes").versions() == [1, 2]
