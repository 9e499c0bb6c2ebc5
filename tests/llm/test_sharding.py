"""Tests that shard sizes are exact and the shuffle is uniform and deterministic."""

from collections import Counter
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows
from tillroll.llm.sharding import (
    CommunicationMatrix,
    sample_multivariate_hypergeometric,
    shuffle_into_shards,
    shuffle_table_into_shards,
)


def test_every_row_gets_one_slot_in_shards_of_exact_size(spark):
    rows = (
        make_edge_case_rows()
        + [(7, "a third of all rows")] * 100
        + [(n, "") for n in range(20, 205)]
    )
    docs = documents(spark, rows)
    sharded_df = shuffle_into_shards(docs.withColumn("Shard", docs.text), shards=8)
    sizes = [len(rows) // 8 + (shard < len(rows) % 8) for shard in range(8)]
    actual = sharded_df.collect()
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    assert_same_rows((row[:2] for row in actual), rows)
    assert sorted(row[-2:] for row in actual) == [
        (s, n) for s in range(8) for n in range(sizes[s])
    ]


def test_order_depends_on_seed_not_partitioning_or_id_order(spark):
    docs = documents(spark, [(doc_id, "") for doc_id in range(2000)])

    def get_shuffled_ids(df, seed):
        sharded_df = shuffle_into_shards(df, 4, seed).orderBy("shard", "slot")
        return [row.doc_id for row in sharded_df.collect()]

    baseline_ids = get_shuffled_ids(docs, 1)
    assert (
        baseline_ids
        == get_shuffled_ids(docs.repartition(5), 1)
        != get_shuffled_ids(docs, 2)
    )
    assert abs(np.corrcoef(baseline_ids, range(2000))[0, 1]) < 0.08
    assert abs(np.corrcoef(baseline_ids[1:], baseline_ids[:-1])[0, 1]) < 0.08


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    sharded_df = shuffle_into_shards(
        documents(spark, [(n, None) for n in range(count)]), shards=8
    )
    assert_same_rows(
        sharded_df.select("shard", "slot"), [(shard, 0) for shard in range(count)]
    )


def test_skewed_table_is_sharded_in_one_exchange(spark, tmp_path):
    rows = (
        make_edge_case_rows()
        + [(None, "a third of all rows")] * 100
        + [(n, "") for n in range(20, 205)]
    )
    docs = documents(spark, rows)
    path = str(tmp_path / "documents")
    docs = docs.withColumn("_metadata", docs.doc_id)
    docs.withColumn("Slot", docs.text).repartition(3).write.parquet(path)
    sharded_df = shuffle_table_into_shards(spark, path, shards=8)
    assert (
        sharded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )

    actual = sharded_df.collect()
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    assert_same_rows((row[:2] for row in actual), rows)
    assert sorted(row.slot * 8 + row.shard for row in actual) == list(range(len(rows)))


def test_table_shuffle_order_is_independent_of_file_splits(spark, tmp_path, configure):
    for name, ids in {"a": range(1700), "b": range(0), "c": range(1700, 2000)}.items():
        table = pa.table({"doc_id": pa.array(ids, pa.int64())})
        pq.write_table(table, tmp_path / f"{name}.parquet", row_group_size=70)

    def get_shuffled_ids(seed):
        sharded_df = shuffle_table_into_shards(spark, str(tmp_path), 4, seed)
        return [
            row.doc_id for row in sorted(sharded_df.collect(), key=lambda row: row[-2:])
        ]

    baseline_ids = get_shuffled_ids(1)
    configure("spark.sql.files.maxPartitionBytes", 2000)
    assert baseline_ids == get_shuffled_ids(1) != get_shuffled_ids(2)
    assert abs(np.corrcoef(baseline_ids, range(2000))[0, 1]) < 0.08
    assert abs(np.corrcoef(baseline_ids[1:], baseline_ids[:-1])[0, 1]) < 0.08


def test_empty_table_returns_empty_result(spark, tmp_path):
    documents(spark, []).write.parquet(path := str(tmp_path / "documents"))
    assert shuffle_table_into_shards(spark, path, shards=8).isEmpty()


def test_target_assignments_are_uniformly_distributed():
    def assign_targets(seed):
        matrix = CommunicationMatrix.for_shards(np.array([3, 2]), shards=2, seed=seed)
        return (*matrix.targets(0), *matrix.targets(1))

    counts = Counter(map(assign_targets, range(4000)))
    assert [n / 4000 for n in counts.values()] == pytest.approx(
        [0.1] * comb(5, 2), abs=0.02
    )


def test_separately_sampled_matrix_rows_match_marginals_at_trillion_scale():
    source_sizes = np.array([3 * 10**12, 0, 17, 10**12, 5, 2 * 10**12, 1])
    matrix = CommunicationMatrix.for_shards(source_sizes, shards=3, seed=-4)
    sampled = np.array([matrix.row(source) for source in range(len(source_sizes))])
    assert sampled.min() >= 0 and sampled.sum(axis=1).tolist() == source_sizes.tolist()
    assert sampled.sum(axis=0).tolist() == matrix.target_sizes.ravel().tolist()


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(1)
    sizes = np.array([3, 2, 4])
    counts = Counter(
        tuple(sample_multivariate_hypergeometric(rng, sizes, 4)) for _ in range(6000)
    )
    for sample, count in counts.items():
        probability = np.prod(list(map(comb, sizes, sample))) / comb(9, 4)
        assert count / 6000 == pytest.approx(probability, abs=0.02)
