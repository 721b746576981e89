"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for temporary columns.
CONFLICTING_COLUMNS = "row digest node first size draw position rank run _slice _salt _key weight strength repeated".split()


def generate_words(seed: int, length: int) -> list[str]:
    rng = random.Random(seed)
    syllables = "an be con de er fi ga ho in jo ka lu me ño or pé".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(length)]


def replace_random_words(words: list[str], seed: int, num_edits: int) -> list[str]:
    positions = set(random.Random(seed).sample(range(len(words)), num_edits))
    return [
        f"edit{seed}x{i}" if i in positions else word for i, word in enumerate(words)
    ]


def create_documents_df(spark, rows: Iterable[tuple]):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [
        (doc_id, text, "en", *(source or ["web"]), text and len(text) or 0)
        for doc_id, text, *source in rows
    ]
    return spark.createDataFrame(records, DOCUMENT_SCHEMA)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'own {name}' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}
