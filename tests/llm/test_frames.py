import re

import pytest
from pyspark.sql.functions import col, length

from tallyard.llm.frames import join_by_doc_key, select_keyed_texts, checkpoint
from tallyard.llm.near_duplicates import group_near_duplicates
from tallyard.llm.repeated_spans import remove_repeated_spans
from tests.llm.support import make_documents_df, random_text
from tests.support import collect_rows


def test_join_by_doc_key_does_not_shuffle_unused_text_column(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = checkpoint(
        make_documents_df(spark, [(1, "one"), (1, "other"), (None, "no id at all")])
    )
    annotations_df = checkpoint(
        select_keyed_texts(
            docs_df, "doc_id", "text", length("text").alias("length")
        ).drop("text")
    )
    joined_df, struct_col = join_by_doc_key(docs_df, annotations_df, "doc_id", "text")
    lengths_df = joined_df.select("doc_id", col(struct_col)["length"].alias("length"))
    lengths_df.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert shuffle_inputs and not any("text#" in columns for columns in shuffle_inputs)
    assert collect_rows(lengths_df) == [(None, 12), (1, 3), (1, 5)]


@pytest.mark.parametrize("operator", [group_near_duplicates, remove_repeated_spans])
def test_multi_step_operator_cleans_up_intermediate_checkpoints(
    spark, shared, operator
):
    result_df = operator(
        make_documents_df(
            spark, [random_text(1, 80), random_text(1, 81), random_text(2, 80)]
        )
    )
    assert len(list(shared.iterdir())) == 1
    assert len(result_df.collect()) == 3
