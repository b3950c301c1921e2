"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from shoppulse.operators.joins import join_lookup
from shoppulse.plans.lineage import Stage, scratch_tables, stage


def connected_components(
    edges: DataFrame, materialize_result: Stage = stage
) -> DataFrame:
    """Label each ``node`` in the undirected ``edges`` (``a``, ``b``) with a representative node as its ``component``.

    Node ids may be numeric or strings. Nodes connected only to themselves or to null are omitted.
    The result is written by ``materialize_result``, and intermediate tables are cleaned up.
    """
    with scratch_tables(edges.sparkSession) as materialize:
        mappings = list(iter_contractions(edges, materialize))
        labels = (
            mappings.pop()
            if mappings
            else edges.selectExpr("a AS node", "b AS component").limit(0)
        )
        for mapping in reversed(mappings):
            final_labels = labels.selectExpr("node AS component", "component AS final")
            labels = join_lookup(mapping, final_labels, ["component"], "left")
            labels = labels.select(
                "node", coalesce("final", "component").alias("component")
            )
        return materialize_result(labels)


def iter_contractions(edges: DataFrame, materialize: Stage) -> Iterator[DataFrame]:
    """Contract the graph until no edges remain, yielding each iteration's ``node`` to ``component`` mapping.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020), which merges each node into a nearby node with the minimum hash. The salt changes every
    iteration, so even a long chain shrinks by a constant factor each time. A two-hop lookahead contracts a hub
    and all its leaves in one iteration; with one hop, leaves with a smaller hash than the hub would remain.
    """
    for salt in count():
        edges = materialize(
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        if edges.isEmpty():
            return
        mapping = materialize(
            _find_two_hop_min_neighbours(
                materialize(_find_min_hash_neighbours(edges, salt)), salt
            )
        )
        yield mapping
        for endpoint in ("a", "b"):
            joined = edges.join(mapping.withColumnRenamed("node", endpoint), endpoint)
            edges = joined.withColumn(endpoint, col("component")).select("a", "b")


def _find_min_hash_neighbours(edges: DataFrame, salt: int) -> DataFrame:
    """Return the ``neighbour`` with the minimum hash for each ``node``."""
    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    return adjacency.groupBy("node").agg(
        min_by("neighbour", xxhash64(lit(salt), "neighbour")).alias("neighbour")
    )


def _find_two_hop_min_neighbours(min_neighbours: DataFrame, salt: int) -> DataFrame:
    """Map each ``node`` to its minimum-hash neighbour or to that neighbour's own, whichever has the smaller hash."""
    two_hop = min_neighbours.join(
        min_neighbours.selectExpr("node AS neighbour", "neighbour AS beyond"),
        "neighbour",
    )
    min_node_expr = (
        f"IF(xxhash64({salt}, neighbour) < xxhash64({salt}, beyond), neighbour, beyond)"
    )
    return two_hop.selectExpr("node", f"{min_node_expr} AS component")
