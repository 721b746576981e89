import math
import re

import numpy as np
import pytest

from riskflow.llm.decontamination import drop_contaminated, find_contamination
from riskflow.llm.queries import contamination_report, read_table
from riskflow.llm.simhash import (
    HammingIndex,
    cumulative_bit_counts,
    compute_window_fingerprints,
)
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    generate_words,
    with_conflicting_columns,
)


def create_benchmark_df(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def collect_contamination(
    spark, texts: list[list[str]], items: list[list[str]]
) -> list[dict]:
    docs = create_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark = enumerate(map(" ".join, items))
    return [
        dict(row.contamination)
        for row in find_contamination(
            docs, create_benchmark_df(spark, benchmark)
        ).collect()
    ]


@pytest.mark.parametrize("length", [1, 13, 255])
def test_fingerprints_match_bitwise_majority(length):
    features = np.random.default_rng(1).integers(1 << 64, size=900, dtype=np.uint64)
    features[300:700] = features[0]
    bits = features[:, None] >> np.arange(64, dtype=np.uint64) & 1
    bit_counts = (
        bits[start : start + length].sum(axis=0) for start in range(901 - length)
    )
    expected = [
        sum(1 << int(bit) for bit in np.flatnonzero(2 * counts > length))
        for counts in bit_counts
    ]
    assert (
        compute_window_fingerprints(cumulative_bit_counts(features), length).tolist()
        == expected
    )


@pytest.mark.parametrize("radius", [0, 2, 5, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(1 << 64, size=200, dtype=np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, radius + i % 2, replace=False))
        for i in range(4000)
    ]
    queries = fingerprints.repeat(20) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert set(zip(*HammingIndex.build(fingerprints, radius).search(queries))) == set(
        zip(*expected)
    )


def test_detects_items_regardless_of_position_case_and_punctuation(spark, monkeypatch):
    monkeypatch.setattr("riskflow.llm.decontamination.INDEX_BYTES", 3000)
    items = [
        generate_words(i, length)
        for i, length in enumerate([3, 5, 14, 15, 17, 37, 60, 700])
    ] + [["solitary"]]
    texts = [
        generate_words(100 + i, [0, 50, 8180][i % 3])
        + item
        + generate_words(200, i % 2 * 40)
        for i, item in enumerate(items)
    ]
    reformatted = [[f"“{word.upper()}!”\n" for word in text] for text in texts]
    assert (
        collect_contamination(spark, texts + reformatted, items)
        == [{i: 1.0} for i in range(len(items))] * 2
    )


def test_detects_near_duplicates_and_ignores_partial_overlaps(spark):
    items = [generate_words(i, 30 + i % 30) for i in range(100)]
    near_duplicates = [
        generate_words(500 + i, 40)
        + replace_random_words(item, i, 1)
        + generate_words(700 + i, 40)
        for i, item in enumerate(items)
    ]
    partial_overlaps = [
        item[:15] + generate_words(900, 60) + item[15:] for item in items
    ] + [items[0][:15], items[0][15:]]
    results = collect_contamination(spark, near_duplicates + partial_overlaps, items)
    assert sum(i in matches for i, matches in enumerate(results[:100])) >= 99
    assert not any(results[100:])


def test_detects_items_with_one_word_inserted_or_deleted(spark):
    items = [generate_words(i, 20 + i % 30) for i in range(200)]
    edited = [
        item[:9] + (["extra", item[9]] if i % 4 < 2 else []) + item[10:]
        for i, item in enumerate(items)
    ]
    results = collect_contamination(
        spark,
        [
            generate_words(500 + i, 40) + words + generate_words(900 + i, 40)
            for i, words in enumerate(edited)
        ],
        items,
    )
    # Inserting a word breaks four of an item's shingles; deleting one breaks five.
    expected_ids = [
        i
        for i, item in enumerate(items)
        if (4 if i % 4 < 2 else 5) <= (len(item) - 4) / 4
    ]
    assert sum(i in results[i] for i in expected_ids) >= 0.98 * len(expected_ids)
    assert not any(
        matches for i, matches in enumerate(results) if i not in expected_ids
    )


def test_downweights_shingles_shared_across_items(spark):
    items = [generate_words(0, 24) + generate_words(i, 40) for i in range(1, 9)]
    shared_weight = 1 / (1 + math.log(8))
    without_prefix = ["x"] * 3 + items[0][3:]
    without_suffix = items[0][:-3] + ["x"] * 3
    assert collect_contamination(
        spark, [without_prefix, without_suffix, generate_words(0, 24)], items
    ) == [
        {0: pytest.approx(1 - 3 * shared_weight / (20 * shared_weight + 40))},
        {0: pytest.approx(1 - 3 / (20 * shared_weight + 40))},
        {},
    ]


def test_multi_pass_search_matches_single_pass(spark, monkeypatch, as_if_large):
    items = [
        (i % 9, " ".join(generate_words(0, 8) + generate_words(i, 30)))
        for i in range(1, 13)
    ]
    texts = [
        f"{items[i % 12][1]} and {items[5 * i % 12][1][12:]}" if i % 3 else items[0][1]
        for i in range(90)
    ]
    docs = create_documents_df(spark, enumerate([*texts, None, "clean"]))
    benchmark = create_benchmark_df(spark, items)
    single_pass_rows = find_contamination(docs, benchmark).collect()
    monkeypatch.setattr("riskflow.llm.decontamination.INDEX_BYTES", 1000)
    multi_pass_df = find_contamination(docs, benchmark)
    assert multi_pass_df.orderBy("doc_id").collect() == single_pass_rows
    assert {len(row.contamination) for row in single_pass_rows} == {0, 1, 2}
    assert (
        "EvalPython"
        not in multi_pass_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("index_bytes", [1 << 20, 100], ids=["one_part", "many_parts"])
def test_handles_edge_case_documents_and_items(spark, monkeypatch, index_bytes):
    monkeypatch.setattr("riskflow.llm.decontamination.INDEX_BYTES", index_bytes)
    item = " ".join(generate_words(1, 20))
    null_id_item = " ".join(generate_words(2, 20))
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (3, "?!"),
        (None, "clean"),
        (4, null_id_item),
        (None, item),
    ]
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*rows, (5, " ".join(generate_words(3, 300_000) + [item]))]
        )
    )
    docs = docs.withColumn("contamination", docs.lang)
    benchmark = create_benchmark_df(
        spark,
        [(1, item), (1, item), (2, None), (3, ""), (4, "..."), (None, null_id_item)],
    )
    assert drop_contaminated(docs, benchmark).collect() == docs.take(5)
    assert drop_contaminated(docs, create_benchmark_df(spark, [])).count() == 8
    assert find_contamination(create_documents_df(spark, []), benchmark).collect() == []


def test_sample_corpus_contamination_matches_brute_force(spark, sample_dir):
    def load_shingle_sets(table: str) -> dict[int, set]:
        rows = read_table(spark, sample_dir, table).collect()
        words_by_id = {
            row[0]: re.findall(r"[^\W_]+", row.text.casefold()) for row in rows
        }
        return {
            row_id: set(zip(*(words[start:] for start in range(5))))
            for row_id, words in words_by_id.items()
        }

    items = load_shingle_sets("benchmark").values()
    docs = load_shingle_sets("documents")
    expected = {
        doc_id
        for doc_id, doc in docs.items()
        if any(len(item & doc) >= 0.75 * len(item) for item in items)
    }
    assert {
        row.doc_id
        for row in contamination_report(spark, sample_dir)
        .filter("contaminated")
        .collect()
    } == expected
    assert expected
