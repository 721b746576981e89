"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, source mixing and tokenization."""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from riskflow.checkpoints import new_checkpoint_path
from riskflow.llm.decontamination import drop_contaminated
from riskflow.llm.jaccard_join import drop_near_duplicates
from riskflow.llm.mixing import mix_sources
from riskflow.llm.quality import drop_low_quality
from riskflow.llm.queries import export_tokens, train_quality_ranker, read_table
from riskflow.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a ranker trained on the labelled documents in ``sf_dir``.

    Texts are scored without truncation, nulls are treated as empty, and duplicate rows get the same result. Nothing is
    dropped unless the labels include both classes.
    """
    return drop_low_quality(docs, train_quality_ranker(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster.

    Texts are compared without truncation. Rows with no words or a null id are not considered duplicates. Only one row
    is kept for a repeated id.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item anywhere in their text.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    Upsampled rows keep their document id. A null source counts as its own source, and rows are sampled regardless of
    their text.
    """
    return mix_sources(docs, annotate=False)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files in the shuffled order, and return each document's position in them and the output ``folder``.

    Every row is tokenized without truncation. A null or empty text produces only the end-of-document token.
    """
    output_dir = new_checkpoint_path(spark)
    return export_tokens(docs, output_dir).withColumn("folder", lit(output_dir))


# Every stage except the last preserves its input columns, whatever their names. Empty input produces empty output.
STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("tokens", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet under the checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_path = new_checkpoint_path(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_path}/{name}")
        docs = spark.read.parquet(f"{checkpoint_path}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into token files under spark.checkpoint.dir."
    )
    parser.add_argument(
        "corpus_dir",
        help="the folder that holds documents, labels and benchmark as Parquet",
    )
    corpus_dir = parser.parse_args().corpus_dir
    totals = [count("*").alias("documents"), F.sum("n_tokens").alias("tokens")]
    run_pipeline(build_session(), corpus_dir).groupBy("folder").agg(*totals).show(
        truncate=False
    )


if __name__ == "__main__":
    main()
