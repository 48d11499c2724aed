"""Tests for the pipeline that turns raw documents into a training stream."""

from __future__ import annotations

from collections import defaultdict

import corpus_pipeline
from tests.helpers import to_multiset, column, create_df
from tests.llm.corpus import EDGE_CASE_DOCS, create_documents_df, generate_text
from triplake.operators import joins
from triplake.session import materialize

QUESTION = generate_text(99, 30)

# The low-quality text and the email address are synthetic test data.
DOCS = [
    *((n, generate_text(n, 120)) for n in range(10)),
    (10, generate_text(10, 120).replace(" ", " | ")),
    (11, generate_text(0, 120)),
    (12, generate_text(1, 130)),
    (13, f"{generate_text(13, 60)}\n{QUESTION}"),
    (14, f"{generate_text(14, 60)} Write to nobody@example.org today."),
    *EDGE_CASE_DOCS,
]


def write_tables(spark, folder, docs) -> str:
    docs.withColumn("n_chars", docs.doc_id).write.parquet(f"{folder}/documents.parquet")
    benchmark_df = create_df(spark, "item_id bigint, text string", [(1, QUESTION)])
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    input_dir = write_tables(spark, tmp_path, create_documents_df(spark, DOCS))
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    schema, dropped_ids = docs.schema, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, materialize(stage(spark, docs, input_dir))
        assert docs.schema == schema
        dropped_ids.append(
            set(column(input_df, "doc_id")) - set(column(docs, "doc_id"))
        )
    assert dropped_ids == [
        {10, 9001, 9002, 9003, 9004, 9005, 9011},
        {11, 12},
        {13},
        set(),
    ]
    [redacted] = docs.filter("doc_id = 14").collect()
    assert redacted.text.endswith("Write to [EMAIL] today.")
    assert (
        redacted.n_chars == len(redacted.text)
        and docs.filter("doc_id = 9007").count() == 1
    )

    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs, input_dir).filter("epoch = 0")
    texts = defaultdict(str)
    for row in mixed_df.orderBy("slot", "offset").collect():
        texts[row.doc_id] += row.text
    assert texts[14] == redacted.text and texts.keys() == {
        row.doc_id for row in docs.collect()
    }


def test_output_is_unchanged_without_broadcast_joins(spark, tmp_path, monkeypatch):
    input_dir = write_tables(spark, tmp_path, create_documents_df(spark, DOCS))
    expected = to_multiset(corpus_pipeline.run(spark, input_dir))
    monkeypatch.setattr(joins, "is_small", lambda df: False)
    assert expected and to_multiset(corpus_pipeline.run(spark, input_dir)) == expected


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, create_documents_df(spark, []))
    ).isEmpty()
