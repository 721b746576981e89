import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskflow.llm.queries import TOKENIZER_FILENAME, read_table, token_index
from riskflow.llm.simple8b import IDS_PER_BLOCK, SYMBOL_COUNTS, BIT_WIDTHS, pack, unpack
from riskflow.llm.token_files import (
    serialize_segment,
    deserialize_segment,
    read_token_files,
    write_token_files,
)
from riskflow.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.corpus import (
    create_documents_df,
    generate_words,
    with_conflicting_columns,
)


def get_reference_token_ids(
    texts: list, tokenizer_filename: str = TOKENIZER_FILENAME
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_filename))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 32), st.integers(0, 700)), max_size=8))
def test_segments_and_individual_blocks_round_trip(runs):
    rng = np.random.default_rng(0)
    ids = np.array(
        [
            token_id
            for bits, length in runs
            for token_id in rng.integers(1 << bits, size=length)
        ],
        np.uint32,
    )
    doc_ids, lengths, packed = deserialize_segment(
        serialize_segment(pa.array([None, -5]), np.array([0, len(ids)]), pack(ids))
    )
    assert (doc_ids.to_pylist(), lengths.tolist(), unpack(packed).tolist()) == (
        [None, -5],
        [0, len(ids)],
        ids.tolist(),
    )
    for block, start in enumerate(range(0, len(ids), IDS_PER_BLOCK)):
        assert (
            unpack(packed, block, block + 1).tolist()
            == ids[start : start + IDS_PER_BLOCK].tolist()
        )


@pytest.mark.parametrize("selector", range(13))
def test_packs_maximum_number_of_ids_per_word(selector):
    token_id = (1 << BIT_WIDTHS[selector]) - 2 if BIT_WIDTHS[selector] else 40_000
    packed = pack(np.full(SYMBOL_COUNTS[selector], token_id, np.uint32))
    assert (packed.words & 15).tolist() == [selector]
    assert len(packed.escapes) == (
        0 if BIT_WIDTHS[selector] else SYMBOL_COUNTS[selector]
    )


@pytest.mark.parametrize("vocabulary", [TOKENIZER_FILENAME, "word_bpe_49k.json"])
def test_memoized_encoder_matches_reference_tokenizer(vocabulary, monkeypatch):
    monkeypatch.setattr("riskflow.llm.tokenizing.MEMO_BYTES", 150_000)
    rng = random.Random(1)
    encoder = Encoder(Path(resolve_tokenizer_path(vocabulary)).read_text())
    fragments = [
        *"  \n\n\t\r\x0b\x1c\x00\x7f\x85\xa0 '.,!_1é語😀sdA",
        "the",
        "'ll",
        "'s",
        "42",
        "<|endoftext|>",
    ]
    for _ in range(4):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(2000)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == get_reference_token_ids(texts, vocabulary)


def test_edge_case_rows_round_trip_in_order_and_orphan_files_are_ignored(
    spark, tmp_path
):
    rows = [
        (9, None),
        (8, ""),
        (None, "no id"),
        (3, " ".join(generate_words(1, 400_000))),
        (2, "twice"),
        (2, "twice"),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    write_token_files(
        docs_df,
        str(tmp_path),
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        end_id=70_000,
    )
    (tmp_path / "data" / "part-000000-lost.s8b").write_bytes(b"left by a lost task")
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    expected = [
        [*ids, 70_000] for ids in get_reference_token_ids([text for _, text in rows])
    ]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        end_id=2,
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_writes_sample_corpus_in_doc_id_order(spark, sample_dir, as_if_large):
    docs = sorted(read_table(spark, sample_dir, "documents").collect())
    expected = []
    start = 0
    for doc, ids in zip(docs, get_reference_token_ids([doc.text for doc in docs])):
        expected.append(
            (doc.doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        start += len(ids) + 1
    assert sorted(map(tuple, token_index(spark, sample_dir).collect())) == expected
