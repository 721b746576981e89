"""Extract the main text of web pages by labelling their leaf blocks with a conditional random field (CRF)."""

from collections import Counter
from collections.abc import Container, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from riskflow.llm.crf import Crf, fit_crf
from riskflow.llm.html_blocks import INLINE_TAGS, Block, Element, extract_leaf_blocks
from riskflow.llm.rows import bounded_sample, text_or_empty

LANDMARKS = ("in:article", "in:main")


def fit_extractor(labelled_df: DataFrame, *, sample_size: int = 2000) -> Crf:
    """Train a CRF on (``html``, ``text``) pages, labelling a block as main text if it matches a line of ``text``.

    Uses at most ``sample_size`` pages, sampled by content hash. Nulls are treated as empty strings. If the training
    data contains no blocks, the model extracts nothing.
    """

    @arrow_udf("struct<features: array<string>, labels: array<boolean>>")
    def build_training_sequences(pages: pa.Array, articles: pa.Array) -> pa.Array:
        rows = []
        for html, text in zip(pages.to_pylist(), articles.to_pylist()):
            blocks, lines = extract_leaf_blocks(html), set(text.split("\n"))
            features = [
                " ".join([*sorted(inherited), *local_features])
                for inherited, local_features in extract_block_features(blocks)
            ]
            rows.append((features, [block.text in lines for block in blocks]))
        return pa.array(
            rows,
            pa.struct(
                {"features": pa.list_(pa.string()), "labels": pa.list_(pa.bool_())}
            ),
        )

    pages = labelled_df.select(
        text_or_empty("html").alias("html"), text_or_empty().alias("text")
    )
    sample = bounded_sample(pages, pages.count(), sample_size, "html", "text")
    sequences = (
        sample.select(build_training_sequences("html", "text").alias("page"))
        .select("page.*")
        .collect()
    )
    return fit_crf(
        ([names.split() for names in features], labels)
        for features, labels in sequences
    )


def extract_main_text(pages: DataFrame, model: Crf) -> DataFrame:
    """Add a ``text`` column with the ``html`` blocks classified as main text, one per line in document order.

    Pages are processed independently without a shuffle, so duplicate rows get identical results. Long, deeply nested or
    malformed markup is parsed in full. Null or empty pages, and pages with no main text, yield an empty string. Empty
    input produces empty output.
    """

    @arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            [predict_main_text(html.as_py(), model) for html in batch], pa.string()
        )

    return pages.withColumn("text", extract(text_or_empty("html")))


def predict_main_text(html: str, model: Crf) -> str:
    blocks = extract_leaf_blocks(html)
    features = extract_block_features(blocks, model.weights)
    ancestor_scores = {
        names: model.evidence(sorted(names))
        for names in {names for names, _ in features}
    }
    labels = model.decode(
        [
            ancestor_scores[names] + model.evidence(local_features)
            for names, local_features in features
        ]
    )
    return "\n".join(block.text for block, is_main in zip(blocks, labels) if is_main)


def extract_block_features(
    blocks: Sequence[Block], vocabulary: Container[str] | None = None
) -> list[tuple[frozenset, list]]:
    """Return each block's ancestor tag and name features (limited to ``vocabulary`` if given) and its local features."""
    ancestor_features = _collect_ancestor_features(blocks, vocabulary)
    containers = [_find_container(block.element) for block in blocks]
    non_link_chars = Counter()
    for block, container in zip(blocks, containers):
        non_link_chars[container] += max(len(block.text) - block.link_characters, 0)
    total_non_link_chars = max(non_link_chars.total(), 1)
    landmarks = [
        name
        for name in LANDMARKS
        if any(name in inherited for inherited in ancestor_features)
    ]
    title_idx = next(
        (
            idx
            for idx, inherited in enumerate(ancestor_features)
            if "in:h1" in inherited
        ),
        None,
    )

    features = []
    for idx, (block, inherited, container) in enumerate(
        zip(blocks, ancestor_features, containers)
    ):
        text = block.text
        local_features = [
            "bias",
            f"tag:{block.element.tag}",
            f"container:{container.tag}",
            f"words:{min((text.count(' ') + 1).bit_length(), 7)}",
            f"links:{min(-(-3 * block.link_characters // len(text)), 3)}",
            f"sentence:{text[-1] in '.!?'}",
            f"share:{4 * non_link_chars[container] // total_non_link_chars}",
            *(
                f"{block.element.tag}-{name}" if name in inherited else f"not-{name}"
                for name in landmarks
            ),
        ]
        if "©" in text:
            local_features.append("copyright")
        if title_idx is not None:
            local_features.append(
                "before-title"
                if idx < title_idx
                else f"with-title:{container is containers[title_idx]}"
            )
        features.append((inherited, local_features))
    return features


def _find_container(element: Element) -> Element:
    """Return the parent of the nearest block-level element."""
    while element.tag in INLINE_TAGS:
        element = element.parent
    return element.parent or element


def _collect_ancestor_features(
    blocks: Sequence[Block], vocabulary: Container[str] | None
) -> list[frozenset[str]]:
    """Collect each block's ancestor features, memoized so that each element is visited once regardless of depth."""
    cache: dict[Element | None, frozenset[str]] = {None: frozenset()}
    for block in blocks:
        uncached, element = [], block.element
        while element not in cache:
            uncached.append(element)
            element = element.parent
        features = cache[element]
        for element in reversed(uncached):
            # Skip page-level classes such as "has-sidebar", which say nothing about an individual block.
            tokens = () if element.tag in ("html", "body") else element.names
            element_features = [
                f"in:{element.tag}",
                *(f"name:{token}" for token in tokens),
            ]
            new_features = [
                name
                for name in element_features
                if name not in features and (vocabulary is None or name in vocabulary)
            ]
            features = cache[element] = (
                features.union(new_features) if new_features else features
            )
    return [cache[block.element] for block in blocks]
