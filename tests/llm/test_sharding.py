import zlib
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from riskflow.llm.queries import document_shards, read_table
from riskflow.llm.sharding import (
    assign_shards,
    compute_shard_capacities,
    build_hash_ring,
)
from tests.llm.corpus import create_documents_df, with_conflicting_columns


def compute_shard_loads(rows) -> Counter:
    loads = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in loads for slot in range(loads[shard])
    }
    return loads


@pytest.mark.parametrize("slack", [0.0, 0.05])
def test_hash_ring_assignment_skips_only_full_shards(spark, slack):
    docs_df = spark.range(5003).select(
        col("id").alias("doc_id"), xxhash64("id").alias("hash")
    )
    rows = assign_shards(docs_df, 12, virtual_nodes=8, slack=slack).collect()
    loads, capacities, (ring_positions, ring_shards) = (
        compute_shard_loads(rows),
        compute_shard_capacities(5003, 12, slack),
        build_hash_ring(12, 8),
    )
    assert len(rows) == 5003 and all(
        loads[shard] <= capacities[shard] for shard in range(12)
    )
    for row in rows:
        probe_order = (ring_shards * 2)[bisect_left(ring_positions, row.hash) :]
        assert all(
            loads[skipped] == capacities[skipped]
            for skipped in probe_order[: probe_order.index(row.shard)]
        )


def test_adding_shard_reassigns_few_rows(spark):
    docs_df = spark.range(20_000).toDF("doc_id")
    before, after = (
        set(assign_shards(docs_df, num_shards).drop("slot").collect())
        for num_shards in (40, 41)
    )
    assert len(before - after) < 0.08 * 20_000


def test_distributes_hot_key_and_edge_case_rows_evenly(spark, as_if_large):
    rows = (
        [(7, "same")] * 60
        + [(None, f"text {i}") for i in range(30)]
        + [(1, None), (2, ""), (3, "x" * 2_000_000)]
    )
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    sharded_rows = assign_shards(docs_df.withColumn("Shard", lit("old")), 10).collect()
    assert set(compute_shard_loads(sharded_rows).values()) == {9, 10}
    assert Counter(row[:-2] for row in sharded_rows) == Counter(
        map(tuple, docs_df.collect())
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_documents_df(spark, []), 3).collect() == []


def test_sample_corpus_shard_loads_differ_by_at_most_one(spark, sample_dir):
    rows = document_shards(spark, sample_dir).collect()
    loads = compute_shard_loads(rows)
    assert (
        set(loads) == set(range(40)) and max(loads.values()) - min(loads.values()) <= 1
    )
    encoded_docs = [
        (row.doc_id, row.text.encode())
        for row in read_table(spark, sample_dir, "documents").collect()
    ]
    assert sorted(row[:3] for row in rows) == sorted(
        (doc_id, len(payload) + 16, zlib.crc32(payload))
        for doc_id, payload in encoded_docs
    )
