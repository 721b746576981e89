"""Prefix filtering: assign texts to neighbourhoods (candidate blocks) so that Jaccard-similar texts share at least one.

Under any global shingle ordering, two sets that meet the similarity threshold share a shingle in their prefixes: the
first ``size - ceil(size * threshold) + 1`` elements of each. Shingles are ordered by ascending document frequency, so
most prefixes contain only shingles unique to their text and exclude boilerplate. Each shared shingle maps to a
neighbourhood identified by the first text containing it (the ``holders`` field), so a near duplicate gets a few
neighbourhoods rather than one per shingle.

Texts are hash-partitioned into chunks (the ``pack`` column) and shingles into buckets, both of bounded size. Shingle
counts are pre-aggregated per chunk before the shuffle, so even a shingle that occurs in every text reaches its bucket
only once per chunk.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from riskflow.llm.arrays import lengths_to_offsets, find_run_starts, sorted_unique
from riskflow.llm.words import build_shingle_sets

# Chunk size scales with the square root of corpus size, within these limits, so each message still holds many shingles.
MIN_CHUNK_BYTES = 4 << 20
MAX_CHUNK_BYTES = 64 << 20
CHUNKS_PER_BUCKET = 2
HOLDER_BITS = 16
MESSAGE_SCHEMA = (
    "sender long, receiver long, tokens binary, counts binary, holders binary"
)
NEIGHBOURHOOD_SCHEMA = "digest binary, node long, n_shingles long, neighbourhoods array<long>, shingles binary"


def find_neighbourhoods(
    texts: DataFrame, total_bytes: int, shingle_size: int, threshold_pct: int
) -> DataFrame:
    """Compute ``n_shingles`` and ``neighbourhoods`` for each distinct text, given ``digest``, ``node`` and ``text``.

    Texts with at least one neighbourhood also get ``shingles``: their sorted 64-bit shingle hashes as bytes.
    """
    chunk_bytes = min(
        max(20 * math.isqrt(total_bytes), MIN_CHUNK_BYTES), MAX_CHUNK_BYTES
    )
    num_chunks = max(
        total_bytes // chunk_bytes,
        4 * texts.sparkSession.sparkContext.defaultParallelism,
    )
    num_buckets = num_chunks // CHUNKS_PER_BUCKET

    def count_tokens(chunk: pa.Table) -> pa.Table:
        return _count_chunk_tokens(chunk, shingle_size, num_buckets)

    def assign_neighbourhoods(chunk: pa.Table, token_stats: pa.Table) -> pa.Table:
        return _choose_neighbourhoods(
            chunk, token_stats, shingle_size, num_buckets, threshold_pct
        )

    chunked_df = texts.withColumn(
        "pack", pmod(xxhash64("digest"), lit(num_chunks))
    ).repartition("pack")
    by_chunk = chunked_df.dropDuplicates(["pack", "digest"]).groupBy("pack")
    stats_df = (
        by_chunk.applyInArrow(count_tokens, MESSAGE_SCHEMA)
        .groupBy("receiver")
        .applyInArrow(_aggregate_token_counts, MESSAGE_SCHEMA)
    )
    return by_chunk.cogroup(stats_df.groupBy("receiver")).applyInArrow(
        assign_neighbourhoods, NEIGHBOURHOOD_SCHEMA
    )


def _shingles_to_tokens(shingle_sets: list[np.ndarray], num_buckets: int) -> np.ndarray:
    """Encode each shingle hash as its bucket ID and its low 32 bits. Collisions can only add candidates."""
    hashes = np.concatenate(shingle_sets)
    return (
        ((hashes >> 32) * np.uint64(num_buckets)) >> 32 << 32 | hashes & 0xFFFFFFFF
    ).view(np.int64)


def _count_chunk_tokens(
    chunk: pa.Table, shingle_size: int, num_buckets: int
) -> pa.Table:
    shingle_sets = build_shingle_sets(chunk["text"].combine_chunks(), shingle_size)
    tokens = _shingles_to_tokens(shingle_sets, num_buckets)
    digest_prefixes = np.frombuffer(
        b"".join(digest[:2] for digest in chunk["digest"].to_pylist()), np.uint16
    )
    order = np.argsort(tokens)
    starts = find_run_starts(tokens[order])
    first_text_ids = np.minimum.reduceat(
        np.repeat(digest_prefixes, list(map(len, shingle_sets)))[order], starts
    )
    counts = np.diff(starts, append=len(tokens)).astype(np.uint32)
    distinct = tokens[order[starts]]
    return _build_messages(
        chunk["pack"][0].as_py(),
        distinct >> 32,
        distinct.astype(np.uint32),
        counts,
        first_text_ids,
    )


def _aggregate_token_counts(tallies: pa.Table) -> pa.Table:
    """Return, per chunk, the document frequency and first text ID of each of its tokens found in multiple texts."""
    tallies = tallies.sort_by("sender")
    chunk_ids = _get_token_senders(tallies)
    tokens = _decode_field(tallies, "tokens", np.uint32)
    sorted_keys = np.sort(tokens.astype(np.int64) << 31 | np.arange(len(tokens)))
    order = sorted_keys & (1 << 31) - 1
    starts = find_run_starts(sorted_keys >> 31)
    doc_freqs = np.add.reduceat(
        _decode_field(tallies, "counts", np.uint32)[order], starts, dtype=np.int64
    )
    first_text_ids = np.minimum.reduceat(
        (chunk_ids << HOLDER_BITS | _decode_field(tallies, "holders", np.uint16))[
            order
        ],
        starts,
    )
    group = np.empty(len(tokens), np.int64)
    group[order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(tokens))
    )
    shared = np.flatnonzero((doc_freqs > 1)[group])
    bucket = tallies["receiver"][0].as_py()
    return _build_messages(
        bucket,
        chunk_ids[shared],
        tokens[shared],
        doc_freqs[group[shared]],
        first_text_ids[group[shared]],
    )


def _choose_neighbourhoods(
    chunk: pa.Table,
    token_stats: pa.Table,
    shingle_size: int,
    num_buckets: int,
    threshold_pct: int,
) -> pa.Table:
    shingle_sets = build_shingle_sets(chunk["text"].combine_chunks(), shingle_size)
    sizes = np.array(list(map(len, shingle_sets)))
    doc_freqs = _decode_field(token_stats, "counts", np.int64)
    first_text_ids = _decode_field(token_stats, "holders", np.int64)
    shared_tokens = pa.array(
        _get_token_senders(token_stats) << 32
        | _decode_field(token_stats, "tokens", np.uint32)
    )
    token_indices = (
        pc.index_in(_shingles_to_tokens(shingle_sets, num_buckets), shared_tokens)
        .fill_null(-1)
        .to_numpy()
    )

    def get_prefix_neighbourhoods(indices: np.ndarray) -> np.ndarray:
        shared = indices[indices >= 0]
        num_in_prefix = len(shared) + (-len(indices) * threshold_pct // 100) + 1
        if num_in_prefix <= 0:
            return first_text_ids[:0]
        rarest_first = shared[np.lexsort((first_text_ids[shared], doc_freqs[shared]))]
        return sorted_unique(first_text_ids[rarest_first[:num_in_prefix]])

    per_text = zip(
        np.split(token_indices, lengths_to_offsets(sizes)[1:-1]),
        chunk["node"].is_valid().to_pylist(),
    )
    neighbourhoods = [
        get_prefix_neighbourhoods(indices) if has_id else first_text_ids[:0]
        for indices, has_id in per_text
    ]
    shingle_bytes = [
        shingles.tobytes() if len(ids) else None
        for shingles, ids in zip(shingle_sets, neighbourhoods)
    ]
    return pa.table(
        {
            "digest": chunk["digest"],
            "node": chunk["node"],
            "n_shingles": sizes,
            "neighbourhoods": pa.array(neighbourhoods, pa.list_(pa.int64())),
            "shingles": pa.array(shingle_bytes, pa.binary()),
        }
    )


def _build_messages(
    sender: int, receivers: np.ndarray, *fields: np.ndarray
) -> pa.Table:
    """Build one row per run of equal receivers, with its ``tokens``, ``counts`` and ``holders`` serialized as bytes."""
    starts = find_run_starts(receivers)
    runs = list(map(slice, starts, [*starts[1:], None]))
    serialized = [
        pa.array([field[run].tobytes() for run in runs], pa.binary())
        for field in fields
    ]
    names = ["sender", "receiver", "tokens", "counts", "holders"]
    return pa.table([np.full(len(runs), sender), receivers[starts], *serialized], names)


def _decode_field(messages: pa.Table, field: str, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(messages[field].to_pylist()), dtype)


def _get_token_senders(messages: pa.Table) -> np.ndarray:
    """Return the sender ID of each token."""
    lengths = np.array(
        [len(tokens) // 4 for tokens in messages["tokens"].to_pylist()], np.int64
    )
    return np.repeat(np.array(messages["sender"].to_pylist(), np.int64), lengths)
