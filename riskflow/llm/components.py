"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, least

from riskflow.checkpoints import checkpoint_with_metrics
from riskflow.llm.rows import salted_join

EDGES_PER_TASK = 500_000


def connected_components(graph_df: DataFrame) -> DataFrame:
    """Label each ``node`` of an edge list (``node``, ``other``) with its smallest reachable node as ``component``.

    The smallest node of each component is omitted from the result.

    In each iteration, a node's smallest neighbour becomes its parent. Its edge to the parent is redirected to the
    grandparent, and its other edges become edges between parents. Path lengths halve each iteration until every
    component is a star.
    """
    edges_df, num_edges = _checkpoint_and_count(_canonicalize_edges(graph_df))
    while True:
        # There are far fewer edges than documents, so the session's partition count would leave most tasks idle.
        num_partitions = max(
            graph_df.sparkSession.sparkContext.defaultParallelism,
            num_edges // EDGES_PER_TASK,
        )
        parents_df, num_nodes = _checkpoint_and_count(
            edges_df.groupBy("node")
            .agg(F.min("other").alias("up"))
            .coalesce(num_partitions)
        )
        other_parents_df = parents_df.select(
            col("node").alias("other"), col("up").alias("other_up")
        )
        joined_df = salted_join(
            edges_df, num_edges, other_parents_df, "other", salt_by="node"
        ).coalesce(num_partitions)
        if num_nodes < num_edges:
            joined_df = salted_join(
                joined_df, num_edges, parents_df, "node", salt_by="other"
            ).coalesce(num_partitions)
            joined_df = joined_df.withColumn("node", expr("IF(other = up, node, up)"))
        elif (
            not num_edges or joined_df.filter(col("other_up").isNotNull()).count() == 0
        ):
            return parents_df.withColumnRenamed("up", "component")
        edges_df, num_edges = _checkpoint_and_count(
            _canonicalize_edges(
                joined_df.withColumn("other", coalesce("other_up", "other"))
            ).coalesce(num_partitions)
        )


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    oriented_df = edges_df.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    return oriented_df.filter("node <> other").distinct()


def _checkpoint_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    checkpointed_df, metrics = checkpoint_with_metrics(df, rows=count("*"))
    return checkpointed_df, metrics["rows"]
