"""Test the corpus jobs on sample tables against Python references and held-out documents."""

import os
import zlib
from hashlib import sha256
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows
from tests.conftest import sample_tables
from tests.llm.test_jaccard_join import brute_force_components
from tests.llm.test_scores import statistics
from tillroll.llm import queries
from tillroll.llm.__main__ import main
from tillroll.llm.word_cache import DEFAULT_TOKENIZER


def table(name: str, scale_factor: str = "sf0.01") -> pd.DataFrame:
    pdf = pd.read_parquet(Path(sample_tables(scale_factor), f"{name}.parquet"))
    return pdf.set_index(pdf.columns[0]).sort_index()


@pytest.fixture(scope="module")
def run(spark):
    def run_job(job, scale_factor: str = "sf0.01") -> pd.DataFrame:
        result = (
            job(spark, sample_tables(scale_factor))
            .toPandas()
            .set_index("doc_id")
            .sort_index()
        )
        assert result.index.equals(table("documents", scale_factor).index)
        return result

    return run_job


@pytest.fixture(scope="module")
def texts() -> pd.Series:
    return table("documents").text


def test_distributes_all_texts_evenly_across_shards(run, texts):
    result = run(queries.shard_assignment)
    assert result.text_crc32.tolist() == [zlib.crc32(text.encode()) for text in texts]
    assert result["size"].tolist() == [len(text.encode()) + 1 for text in texts]
    assert sorted(result.slot * 8 + result.shard) == list(range(len(texts)))


def test_token_digests_match_reference_tokenizer(run, texts):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    token_ids = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    file_index = run(queries.token_file_index)
    round_trip = run(queries.bpe_round_trip)
    assert file_index.ids_crc32.tolist() == [
        zlib.crc32(np.array([*ids, 1], "<u4")) for ids in token_ids
    ]
    assert (file_index.start + file_index.n_tokens).tolist() == list(
        np.cumsum([len(ids) + 1 for ids in token_ids])
    )
    assert round_trip.n_tokens.tolist() == list(map(len, token_ids))
    assert round_trip.ids_sha256.tolist() == [
        sha256(np.array(ids, "<u4")).hexdigest() for ids in token_ids
    ]
    decoded = tokenizer.decode_batch(token_ids, skip_special_tokens=False)
    assert round_trip.decoded_sha256.tolist() == [
        sha256(text.encode()).hexdigest() for text in decoded
    ]


def test_masked_model_scores_every_word(run, texts):
    result = run(queries.masked_model_scores)
    assert result.n_tokens.tolist() == [len(text.encode().split()) for text in texts]
    assert np.isfinite(result.pseudo_log_likelihood).all()


def test_near_duplicate_components_match_brute_force(run, texts):
    assert_same_rows(
        run(queries.near_duplicate_components).itertuples(),
        brute_force_components(dict(texts)),
    )


def test_detects_toxicity_in_held_out_documents(run):
    result = run(queries.toxicity_scores, "sf0.1").join(
        table("labels", "sf0.1"), how="inner"
    )
    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in result.index
    ]
    positive_rates = result[result.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[0] <= 0.01 and positive_rates[1] >= 0.9


def test_identifies_language_of_held_out_documents(run):
    result = run(queries.language_predictions)
    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in result.index
    ]
    assert (result.lang_pred == table("documents").lang)[result.held_out].mean() >= 0.98


def test_quality_verdicts_match_labels(run, texts):
    result = run(queries.quality_verdicts)
    assert list(result.iloc[:, :6].itertuples(False, None)) == list(
        map(statistics, texts)
    )
    retention_rates = (
        result[~result.base_failed].join(table("labels")).groupby("quality").kept.mean()
    )
    assert retention_rates[0] <= 0.05 and retention_rates[1] >= 0.99


def test_flags_documents_containing_benchmark_items(run, texts):
    def normalize_text(column: pd.Series) -> pd.Series:
        return column.map(lambda text: "".join(filter(str.isalnum, text.lower())))

    items = normalize_text(table("benchmark").text)
    expected_flags = [
        any(item in text for item in items) for text in normalize_text(texts)
    ]
    assert (
        any(expected_flags)
        and run(queries.benchmark_contamination).contaminated.tolist() == expected_flags
    )


def test_deduplication_empties_texts_after_first_occurrence(run, texts):
    result = run(queries.deduplicated_texts)
    assert (result.text.map(len) + result.n_removed_chars).tolist() == list(
        map(len, texts)
    )
    is_long_duplicate = texts.duplicated() & (texts.str.split().map(len) >= 30)
    assert (
        is_long_duplicate.any()
        and (result.text[is_long_duplicate].str.strip() == "").all()
    )


def test_runs_job_from_cli(spark, tmp_path):
    output_args = ["--output-dir", str(tmp_path), "--save", str(tmp_path / "index")]
    main(["token_file_index", "--data-dir", sample_tables("sf0.001"), *output_args])
    assert len(pd.read_parquet(tmp_path / "index")) == len(
        table("documents", "sf0.001")
    )
    assert list((tmp_path / "token_files").glob("*.bin"))
