"""End-to-end corpus pipeline tests. The toxic, duplicate and contaminated texts are synthetic."""

from random import Random

import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from tests.builders import create_df, append_parquet_file
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    make_edge_case_rows,
    generate_sentences,
)
from tillroll.llm import corpus
from tillroll.scratch import materialize_to_storage

LABEL_SCHEMA = {"doc_id": "bigint", "quality": "int", "toxic": "int"}
BENCHMARK_SCHEMA = {"item_id": "bigint", "text": "string"}


def write_corpus(data_dir, docs=(), labels=(), items=()) -> str:
    append_parquet_file(data_dir, "documents", docs, DOCUMENT_SCHEMA)
    append_parquet_file(data_dir, "labels", labels, LABEL_SCHEMA)
    append_parquet_file(data_dir, "benchmark", items, BENCHMARK_SCHEMA)
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = Random(12)

    def generate_text(toxic: bool = False) -> str:
        return f"{generate_sentences(rng, 6)}{' Snarg, you snarg, snarg!' * toxic} {generate_sentences(rng, 6)}"

    labels = [(doc_id, 1, int(doc_id % 8 == 0)) for doc_id in range(240)]
    original = generate_text()
    passage = generate_sentences(rng, 6)
    benchmark_item = generate_sentences(rng, 3)
    data_dir = write_corpus(
        tmp_path,
        [(doc_id, generate_text(toxic)) for doc_id, _, toxic in labels],
        labels,
        [(1, benchmark_item)],
    )
    unique_text = generate_text()
    texts_by_id = {
        100: generate_text(toxic=True),
        101: original,
        102: f"{original} More.",
        103: f"{generate_text()} {passage}",
        104: f"{passage} {unique_text}",
        105: passage,
        106: f"{generate_text()} {benchmark_item} {generate_text()}",
    }
    docs = documents(spark, [*make_edge_case_rows(), *texts_by_id.items()])
    docs = docs.withColumns(
        {"n_chars": length("text").cast("long"), "removed_spans": lit(1)}
    )

    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    expected_dtypes, expected_ids = docs.dtypes, {
        row.doc_id for row in docs.select("doc_id").collect()
    }
    for (stage_name, stage), dropped_ids in zip(
        filter_stages, [{100}, {4, 102}, {105}, {106}], strict=True
    ):
        docs, expected_ids = (
            materialize_to_storage(stage(spark, docs, data_dir)),
            expected_ids - dropped_ids,
        )
        assert {
            row.doc_id for row in docs.select("doc_id").collect()
        } == expected_ids, stage_name
        assert docs.dtypes == expected_dtypes
    assert_same_rows(
        docs.filter("doc_id = 104").select("text", "n_chars"),
        [(unique_text, len(unique_text))],
    )
    encoded_df = encode(spark, docs, data_dir).select("doc_id", col("n_tokens") > 0)
    assert_same_rows(
        encoded_df,
        [(doc_id, doc_id not in (0, 1, 2)) for doc_id in [*expected_ids, None]],
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert (
        result_df.columns == ["doc_id", "token_ids", "n_tokens"] and result_df.isEmpty()
    )


@pytest.mark.parametrize("limit", [1, 2])
def test_broadcasts_ids_only_within_limit(spark, monkeypatch, as_on_a_cluster, limit):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", limit)
    docs = documents(spark, [(1, "a"), (2, "b"), (None, "c")])
    ids_df = create_df(spark, [(1,), (None,)], {"doc_id": "bigint"})
    assert ("Broadcast" in get_physical_plan(corpus.filter_by_ids(docs, ids_df))) == (
        limit == 2
    )
    assert_same_rows(corpus.filter_by_ids(docs, ids_df).select("text"), [("a",)])
    assert_same_rows(corpus.exclude_ids(docs, ids_df).select("text"), [("b",), ("c",)])
