from tallyard.streaming.ordering import run_in_time_order
from tests.support import collect_rows


def test_backlog_is_processed_in_time_order_and_sorted_copy_is_removed(
    spark, tables, out, shared
):
    backlog_df = spark.range(2).selectExpr(
        "id", "TIMESTAMP '2025-01-01 12:00:00Z' - id * INTERVAL 1 HOUR AS at"
    )
    backlog_df.write.parquet(tables)
    stream_df = spark.readStream.schema(backlog_df.schema).parquet(tables)
    batches = []
    run_in_time_order(
        stream_df,
        "at",
        lambda df: df,
        out,
        lambda batch_df, _: batches.append(collect_rows(batch_df, "id")),
        1,
    )
    assert batches == [[(1,)], [(0,)]]
    assert not list(shared.iterdir())
