"""Tests for byte-pair encoding and token files against ``tokenizers`` output on full texts."""

import json
import os
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_sentences,
)
from tillroll.llm import bpe, token_files, word_cache
from tillroll.llm.word_cache import WordCache, to_arrow_token_ids

_TEXT_FRAGMENTS = [*" \n\t.,'<!1é ́　", "  ", "the", "S", "'s", "aaaa", "<|endoftext|>"]
any_text = st.text() | st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=60).map(
    "".join
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_path(request) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], request.param))


@pytest.fixture(scope="module")
def library(tokenizer_path) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture(scope="module")
def encoder(library) -> WordCache:
    return WordCache(bpe.Encoder(library.to_str()).encode, library.to_str())


def reference_token_ids(library: Tokenizer, text: str | None) -> list[int]:
    return library.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=200)
@given(texts=st.lists(any_text, min_size=1, max_size=5))
def test_token_ids_match_reference_tokenizer(library, encoder, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(library, t) for t in texts
    ]


def test_cache_overflow_does_not_change_token_ids(library, encoder, monkeypatch):
    monkeypatch.setattr(word_cache, "_MAX_CACHE_BYTES", 100)
    for text in EDGE_CASE_TEXTS * 2:
        assert encoder.encode(pa.array([text], pa.string())).to_pylist() == [
            reference_token_ids(library, text)
        ]


def test_encodes_full_texts_when_tokenizer_may_cross_word_boundaries():
    cache = WordCache(
        lambda texts: to_arrow_token_ids([[len(t)] for t in texts]),
        '{"added_tokens": []}',
    )
    assert cache.encode(pa.array(["two words", None])).to_pylist() == [[9], [0]]


def test_documents_are_encoded_and_decoded_without_a_shuffle(
    spark, library, tokenizer_path
):
    rows = [
        (doc_id, reference_token_ids(library, text))
        for doc_id, text in make_edge_case_rows()
    ]
    encoded_df = bpe.encode_documents(
        documents(spark, make_edge_case_rows()), tokenizer_path
    )
    decoded_df = bpe.decode_documents(encoded_df, tokenizer_path)
    expected = [
        (
            doc_id,
            library.decode(ids, skip_special_tokens=False),
            np.array(ids, "<u4").tobytes(),
        )
        for doc_id, ids in rows
    ]
    assert "Exchange" not in get_physical_plan(decoded_df)
    assert_same_rows(decoded_df, expected)


def test_decode_skips_unknown_ids_and_replaces_truncated_characters(
    spark, library, tokenizer_path
):
    truncated_ids = reference_token_ids(library, "𓀀")[:1]
    rows = [(1, None), (2, [-1, None, 10**6, *truncated_ids])]
    encoded_df = spark.createDataFrame(rows, "doc_id int, token_ids array<bigint>")
    decoded_df = bpe.decode_documents(encoded_df, tokenizer_path).select(
        "doc_id", "text"
    )
    assert_same_rows(decoded_df, [(1, ""), (2, library.decode(truncated_ids))])


def test_rejects_unsupported_tokenizer_config(spark, library, tmp_path):
    spec = json.loads(library.to_str())
    spec["model"]["byte_fallback"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte_fallback"):
        bpe.encode_documents(documents(spark, []), str(tmp_path / "other.json"))


def test_token_files_contain_all_documents_in_id_order(
    spark, library, tokenizer_path, tmp_path
):
    output_dir = tmp_path / "token files"
    eos_id = 1 if "word" in tokenizer_path else 70_000
    rows = make_edge_case_rows() + [
        (doc_id, generate_sentences(Random(doc_id), 2)) for doc_id in range(80, 20, -1)
    ]
    docs = documents(spark, rows)
    parts = token_files.write_token_files(
        docs, str(output_dir), eos_id, tokenizer_path, 3
    ).collect()
    actual = (
        token_files.read_token_files(spark, str(output_dir)).orderBy("start").collect()
    )

    expected = [
        (doc_id, [*reference_token_ids(library, text), eos_id]) for doc_id, text in rows
    ]
    assert_same_rows(((row.doc_id, row.token_ids) for row in actual), expected)
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in actual] == [None, None, *non_null_ids]
    assert [row.start for row in actual] == np.cumsum(
        [0, *(len(r[2]) for r in actual)]
    )[:-1].tolist()

    token_stream = [token for row in actual for token in row.token_ids]
    assert len(parts) == 3 and {part.id_type for part in parts} == {
        "<u2" if eos_id == 1 else "<u4"
    }
    for part in parts:
        stem = output_dir / f"tokens-{part.part:06d}"
        ids = np.memmap(f"{stem}.bin", part.id_type)
        offsets = np.memmap(f"{stem}.idx", "<u8")
        assert ids.tolist() == token_stream[part.base : part.base + part.tokens]
        assert (
            len(offsets) == part.documents + 1
            and (ids[offsets[1:] - 1] == eos_id).all()
        )


def test_part_count_scales_with_corpus_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "DOCUMENTS_PER_PART", 20)
    docs = documents(spark, [(n, None) for n in range(230)])
    output_dir = str(tmp_path / "tokens")
    parts = token_files.write_token_files(docs, output_dir, 1).collect()
    assert len(parts) == 12 and max(part.documents for part in parts) <= 20
    tokens_df = token_files.read_token_files(spark, output_dir)
    assert_same_rows(tokens_df, [(n, n, [1]) for n in range(230)])


def test_empty_input_writes_no_tokens_and_existing_output_is_rejected(spark, tmp_path):
    docs = documents(spark, [])
    output_dir = str(tmp_path / "tokens")
    assert bpe.round_trip(docs).isEmpty()
    with pytest.raises(FileNotFoundError):
        token_files.read_token_files(spark, output_dir)
    assert token_files.write_token_files(docs, output_dir, 1).isEmpty()
    assert token_files.read_token_files(spark, output_dir).isEmpty()
    with pytest.raises(FileExistsError):
        token_files.write_token_files(docs, output_dir, 1)
