"""Queries that run each corpus operator, with its production settings, on a full table in a corpus directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html), each as ``NAME.parquet``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    xxhash64,
    zeroifnull,
)

from riskflow.checkpoints import new_checkpoint_path
from riskflow.llm.crf import Crf
from riskflow.llm.decontamination import find_contamination
from riskflow.llm.embedding_dedup import find_similar_vectors
from riskflow.llm.jaccard_join import jaccard_components
from riskflow.llm.main_text import extract_main_text
from riskflow.llm.mixing import mix_sources
from riskflow.llm.personal_data import BASE_RECOGNIZERS, RECOGNIZERS, find_personal_data
from riskflow.llm.quality import Ranker, fit_ranker, score_quality
from riskflow.llm.rows import format_spans, text_or_empty
from riskflow.llm.secret_scan import BASE_RULES, RULES, scan_secrets
from riskflow.llm.sharding import assign_shards
from riskflow.llm.token_files import read_token_files, write_token_files
from riskflow.llm.tokenizing import resolve_tokenizer_path

SHARDS = 40
TOKENIZER_FILENAME = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def embedding_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, its cluster, and whether it is the representative."""
    return find_similar_vectors(read_table(spark, input_dir, "embeddings"))


def source_mixture(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one shuffled epoch, sampling each source in proportion to the square root of its document count."""
    return mix_sources(read_table(spark, input_dir, "documents"))


def is_held_out() -> Column:
    """Flag the 20% of documents whose labels are held out to evaluate the quality ranker."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def train_quality_ranker(spark: SparkSession, input_dir: str) -> Ranker:
    labels = read_table(spark, input_dir, "labels").filter(~is_held_out())
    return fit_ranker(read_table(spark, input_dir, "documents"), labels)


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, from a ranker trained without the held-out labels."""
    scored_df = score_quality(
        read_table(spark, input_dir, "documents"),
        train_quality_ranker(spark, input_dir),
    )
    predicted = col("passes").cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def secret_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report secrets and verdict counts per document, treating each document as a repository owned by its source."""
    secrets_df = scan_secrets(
        read_table(spark, input_dir, "documents"), repository="doc_id", owner="source"
    )
    verdict_counts = _count_occurrences(
        col("secrets.verdict"), ["live", "shared", "example", "placeholder"]
    )
    return secrets_df.select(
        "doc_id",
        *_summarize_spans(col("secrets"), [*BASE_RULES], [*RULES]),
        *verdict_counts,
    )


def page_articles(spark: SparkSession, input_dir: str, model: Crf) -> DataFrame:
    """Extract the main text of each page using a model from ``fit_extractor``."""
    articles = extract_main_text(read_table(spark, input_dir, "pages"), model)
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def personal_data_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's PII spans and their highest score."""
    pii_df = find_personal_data(read_table(spark, input_dir, "documents"))
    summary = _summarize_spans(
        col("personal_data"), [*BASE_RECOGNIZERS], [*RECOGNIZERS]
    )
    return pii_df.select(
        "doc_id", *summary, array_max("personal_data.score").alias("top_score")
    )


def contamination_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, their IDs, and the highest similarity."""
    contamination_df = find_contamination(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        (size("contamination") > 0).alias("contaminated"),
        zeroifnull(array_max("contamination.similarity")).alias("similarity"),
        array_join(col("contamination.item_id").cast("array<string>"), ",").alias(
            "items"
        ),
    )


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard_components(read_table(spark, input_dir, "documents"))


def export_tokens(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write token files, by default under the checkpoint directory, and read them back to build a document index."""
    spark = docs.sparkSession
    token_dir = output_dir or new_checkpoint_path(spark)
    write_token_files(
        docs, token_dir, resolve_tokenizer_path(TOKENIZER_FILENAME), end_id=EOS_TOKEN_ID
    )
    return read_token_files(spark, token_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_index(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all documents as token files, ordered by ``doc_id``."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    return export_tokens(docs.orderBy("doc_id", xxhash64("text")), output_dir)


def document_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document a shard and slot. Shards are balanced by ``rows``: row counts differ by at most one."""
    docs = read_table(spark, input_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 16).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(docs, SHARDS).withColumn("grown_shard", lit(None).cast("int"))


def _count_occurrences(values: Column, names: Sequence[str]) -> list[Column]:
    return [
        (size(values) - size(array_remove(values, name)))
        .cast("long")
        .alias(f"n_{name}")
        for name in names
    ]


def _summarize_spans(
    spans: Column, base_kinds: Sequence[str], kinds: Sequence[str]
) -> list[Column]:
    """Return columns for the span count per base kind, a digest of the base spans, and the list of all spans."""
    digest = sha2(format_spans(spans, base_kinds), 256)
    return [
        *_count_occurrences(spans["kind"], base_kinds),
        digest.alias("base_sha256"),
        format_spans(spans, kinds).alias("spans"),
    ]
