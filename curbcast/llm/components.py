"""Distributed connected components over an edge list, without collecting any component."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.llm.tables import save_and_sum


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return ``(doc_id, root)`` for each non-root node; the root is its component's smallest id.

    ``pairs_df`` has the columns ``left`` and ``right``. Edges are directed from the larger id to
    the smaller. In each iteration a node keeps its smallest parent, links its other parents to
    that one and jumps to its grandparent (pointer jumping), halving path lengths. There is no
    iteration limit. The only operations are a minimum, which is partially aggregated before the
    shuffle, and joins, whose skewed keys Spark splits.
    """
    edges_df = pairs_df.filter("left != right").select(
        F.greatest("left", "right").alias("doc_id"),
        F.least("left", "right").alias("root"),
    )
    while True:
        parents_df = edges_df.groupBy("doc_id").agg(
            F.min("root").alias("parent"), F.max("root").alias("far")
        )
        parents_df, num_multi_parent = save_and_sum(
            parents_df, F.col("parent") != F.col("far")
        )
        grandparents_df = parents_df.select(
            F.col("doc_id").alias("parent"), F.col("parent").alias("above")
        )
        updated_df = parents_df.join(grandparents_df, "parent", "left").select(
            "doc_id",
            F.coalesce("above", "parent").alias("root"),
            F.isnotnull("above").alias("new"),
        )
        if num_multi_parent:
            other_parents_df = edges_df.join(
                parents_df.filter("parent != far"), "doc_id"
            ).filter("root != parent")
            updated_df = updated_df.union(
                other_parents_df.select("root", "parent", F.lit(True)).distinct()
            )
        updated_df, num_changed = save_and_sum(updated_df, F.col("new"))
        edges_df = updated_df.drop("new")
        if not num_changed:
            return edges_df
