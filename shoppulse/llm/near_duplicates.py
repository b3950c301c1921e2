"""Cluster exact and near-duplicate documents.

Two texts share an edge if their BagMinHash signatures match in an LSH band and the exact weighted Jaccard
similarity of their shingle multisets meets the threshold. Clusters are the connected components.
Every edge in an LSH bucket is accounted for, regardless of bucket size, without materialising all pairs:

1. Deduplicate identical texts into a single node.
2. Compare each bucket member with the bucket's leader (lowest ``doc_id``). This connects groups of
   near-duplicates in linear time and leaves most buckets with a single component.
3. Prune buckets with many components, which arise when unrelated texts share a passage. Texts with too
   many shingles unique to their own component provably can't meet the threshold and are dropped.
4. Compare the remaining texts in bounded-size tiles, across components only, and emit just the edges
   of a spanning forest.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    lower,
    md5,
    min_by,
    monotonically_increasing_id,
    struct,
    unhex,
)

from shoppulse.llm.bag_minhash import ShingleMultisets
from shoppulse.llm.columns import unique_column_name
from shoppulse.llm.ragged import RaggedArray
from shoppulse.llm.workers import apply_text_udf, encode_utf8
from shoppulse.operators.components import connected_components
from shoppulse.operators.joins import join_lookup
from shoppulse.plans.lineage import Stage, scratch_tables, stage
from shoppulse.session import shuffle_partitions

# Fixed per-text overhead, in shingles, which bounds the number of short texts in a tile.
_TEXT_LOAD = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A pair with similarity s matches in no band with probability ``(1 - s ** rows) ** bands``. With the
    defaults, this false negative rate is 5e-5 at the threshold and 2e-10 at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows: int = 5
    crowd: int = 32
    """Buckets with more components than this are pruned before tiling. Does not affect results."""
    block_shingles: int = 100_000
    """Target size, in shingles, of each of a tile's two blocks. Does not affect results."""

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows, self.block_shingles) < 1
        ):
            raise ValueError(
                f"the threshold must be in (0, 1] and all sizes positive: {self}"
            )

    def occurrences(self, texts: Sequence[bytes]) -> RaggedArray:
        """Expand each text's shingle multiset into a set, so that plain Jaccard equals weighted Jaccard."""
        return ShingleMultisets.of(texts, self.shingle_words).occurrences()


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a cluster, adding ``class_id``, ``class_key`` and ``is_representative``.

    A cluster's representative has the lowest ``doc_id`` (nulls last, ties broken by lowest text MD5).
    Its id is the ``class_id`` and its MD5 is the ``class_key``, which distinguishes clusters even when
    ids are null or duplicated. All duplicates of the representative row are flagged. Texts without words
    (such as null, empty or punctuation-only texts) are clustered only with identical texts.
    """
    join_key = unique_column_name(docs, "digest")
    cluster_col = unique_column_name(docs, "class")
    clusters = _cluster_texts(docs, config).select(
        col("digest").alias(join_key), col("class").alias(cluster_col)
    )
    joined = join_lookup(docs.withColumn(join_key, _digest()), clusters, [join_key])
    cluster_id = col(cluster_col)["doc_id"]
    cluster_digest = col(cluster_col)["digest"]
    output_cols = {
        "class_id": cluster_id,
        "class_key": lower(F.hex(cluster_digest)),
        "is_representative": col("doc_id").eqNullSafe(cluster_id)
        & (col(join_key) == cluster_digest),
    }
    return joined.withColumns(output_cols).drop(join_key, cluster_col)


def remove_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each cluster's representative row unchanged, keeping an arbitrary copy if it is duplicated."""
    join_key = unique_column_name(docs, "identity")
    clusters = _cluster_texts(docs, config).filter("digest = class.digest")
    representatives = clusters.select(struct("digest", "class.doc_id").alias(join_key))
    keyed_docs = docs.withColumn(join_key, struct(_digest().alias("digest"), "doc_id"))
    return (
        keyed_docs.dropDuplicates([join_key])
        .join(representatives, join_key, "semi")
        .drop(join_key)
    )


def _digest() -> Column:
    return unhex(md5(encode_utf8("text")))


def _cluster_texts(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Map each distinct text's ``digest`` to a ``class`` struct with its representative's doc_id and digest."""
    with scratch_tables(docs.sparkSession) as keep:
        nodes = keep(_build_text_nodes(docs, config))
        members = keep(_get_bucket_members(nodes))
        texts = keep(_join_member_texts(members, nodes, docs))
        leader_components = connected_components(
            _find_edges_to_leaders(members, texts, config, keep), keep
        )
        unresolved = keep(
            _filter_multi_component_buckets(
                _with_component(members.drop("leader"), leader_components, "node")
            )
        )
        candidates = unresolved.join(
            _find_prunable_members(unresolved, texts, config, keep),
            ["node", "bucket"],
            "anti",
        )
        tiles = _tiles(
            keep(_filter_multi_component_buckets(keep(candidates.drop("components")))),
            config.block_shingles,
        )
        tile_components = connected_components(
            _find_edges_in_tiles(join_lookup(tiles, texts, ["node"]), config), keep
        )

        labelled = _with_component(
            nodes.select("node", "digest", "doc_id"), leader_components, "node"
        )
        labelled = keep(_with_component(labelled, tile_components, "component"))
        sort_key = struct(col("doc_id").isNull().alias("nameless"), "doc_id", "digest")
        clusters = labelled.groupBy("component").agg(F.min(sort_key).alias("class"))
        return stage(
            join_lookup(labelled, clusters, ["component"]).select("digest", "class")
        )


def _build_text_nodes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build one ``node`` per distinct text: its ``digest``, lowest ``doc_id``, ``size`` in shingles and ``buckets``."""

    def compute_sketches(texts: Sequence[bytes]) -> pa.Array:
        multisets = ShingleMultisets.of(texts, config.shingle_words)
        buckets = multisets.band_keys(config.bands, config.rows).to_arrow()
        return pa.StructArray.from_arrays(
            [multisets.sizes(), buckets], ["size", "buckets"]
        )

    sketch_expr = apply_text_udf(
        compute_sketches, "struct<size: bigint, buckets: array<bigint>>", "text"
    )
    sketches = docs.select(
        "doc_id", _digest().alias("digest"), sketch_expr.alias("sketch")
    )
    deduplicated = sketches.groupBy("digest", "sketch.size", "sketch.buckets").agg(
        F.min("doc_id").alias("doc_id")
    )
    return deduplicated.withColumn("node", monotonically_increasing_id())


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node``, ``size`` and the bucket's ``leader`` for buckets with more than one node."""
    banded = nodes.select(explode("buckets").alias("bucket"), "node", "size", "doc_id")
    leader = coalesce(min_by("node", "doc_id"), F.min("node"))
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(leader.alias("leader"), count("*").alias("n"))
        .filter("n > 1")
    )
    return join_lookup(banded.drop("doc_id"), shared_buckets.drop("n"), ["bucket"])


def _join_member_texts(
    members: DataFrame, nodes: DataFrame, docs: DataFrame
) -> DataFrame:
    """Look up each member node's ``text``. The join key includes ``doc_id`` to avoid skew from exact duplicates."""
    member_nodes = join_lookup(
        nodes, members.select("node").distinct(), ["node"], "semi"
    )
    member_nodes = member_nodes.select(
        struct("digest", "doc_id").alias("identity"), "node", "size"
    )
    keyed_texts = docs.select(
        struct(_digest().alias("digest"), "doc_id").alias("identity"),
        encode_utf8("text").alias("text"),
    )
    return (
        keyed_texts.join(member_nodes, "identity")
        .drop("identity")
        .dropDuplicates(["node"])
    )


def _find_edges_to_leaders(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig, keep: Stage
) -> DataFrame:
    """Return edges (``a``, ``b``) from members to their bucket leaders where similarity meets the threshold."""

    def are_similar(member_texts: Sequence[bytes], leader_texts: pa.Array) -> pa.Array:
        left = config.occurrences(member_texts)
        right = config.occurrences(leader_texts.to_pylist())
        overlap = np.array(
            [
                len(np.intersect1d(a, b, assume_unique=True))
                for a, b in zip(left, right, strict=True)
            ]
        )
        return pa.array(
            overlap / (left.lengths + right.lengths - overlap) >= config.threshold
        )

    pairs = members.filter("node != leader").select("node", "size", "leader").distinct()
    pairs = pairs.join(
        texts.selectExpr("node AS leader", "size AS leader_size"), "leader"
    )
    pairs = pairs.filter(
        least("size", "leader_size") / greatest("size", "leader_size")
        >= config.threshold
    )
    salted_pairs = keep(_salt_by_leader(pairs, config.block_shingles))
    leaders = texts.selectExpr("node AS leader", "text AS leader_text")
    leaders = leaders.join(salted_pairs.select("leader", "team").distinct(), "leader")
    pairs = salted_pairs.join(texts, "node").join(leaders, ["leader", "team"])
    similar_pairs = pairs.filter(
        apply_text_udf(are_similar, "boolean", "text", col("leader_text"))
    )
    return similar_pairs.selectExpr("node AS a", "leader AS b")


def _salt_by_leader(pairs: DataFrame, block_shingles: int) -> DataFrame:
    """Salt the ``leader`` key with ``team``: one salt per block of text, capped at the shuffle partition count.

    Each leader's text is then shuffled once per salt, and verification of a large cluster is spread across tasks.
    """
    n_blocks = ceil(F.sum(_load(block_shingles)) / block_shingles)
    salt_counts = pairs.groupBy("leader").agg(
        least(n_blocks, lit(shuffle_partitions(pairs.sparkSession))).alias("teams")
    )
    return join_lookup(pairs, salt_counts, ["leader"]).selectExpr(
        "node", "leader", "pmod(xxhash64(node), teams) AS team"
    )


def _load(block_shingles: int) -> Column:
    """Return a text's size plus overhead, in shingles, capped at one block because a text can't be split."""
    return least(col("size") + _TEXT_LOAD, lit(block_shingles))


def _with_component(rows: DataFrame, components: DataFrame, node_col: str) -> DataFrame:
    """Look up the ``component`` of the node in ``node_col``, defaulting to the node itself if it has no edges."""
    joined = rows.join(
        components.selectExpr(f"node AS {node_col}", "component AS merged"),
        node_col,
        "left",
    )
    return joined.withColumn("component", coalesce("merged", node_col)).drop("merged")


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that span multiple components, adding the count as ``components``."""
    counts = members.groupBy("bucket").agg(
        count_distinct("component").alias("components")
    )
    return join_lookup(members, counts.filter("components > 1"), ["bucket"])


def _find_prunable_members(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig, keep: Stage
) -> DataFrame:
    """Return ``node`` and ``bucket`` for members of oversized buckets that can't match another component.

    A text's similarity to another is bounded above by the fraction of its shingles that they share.
    """
    oversized = members.filter(col("components") > config.crowd)
    shingles_expr = apply_text_udf(
        lambda batch: config.occurrences(batch).to_arrow(), "array<bigint>", "text"
    )
    nodes = oversized.select("node", "component").distinct().join(texts, "node")
    shingle_sets = keep(
        nodes.select("node", "component", "size", shingles_expr.alias("bag"))
    )
    shingles = shingle_sets.select(
        "node", "component", "size", explode("bag").alias("shingle")
    )
    shared_flags = shingles.groupBy("shingle").agg(
        (F.min("component") != F.max("component")).alias("several")
    )
    unshared_counts = (
        join_lookup(shingles, shared_flags.filter("several"), ["shingle"], "anti")
        .groupBy("node", "size")
        .count()
    )
    prunable = unshared_counts.filter(
        (col("size") - col("count")) / col("size") < config.threshold
    )
    return oversized.join(prunable, "node", "semi").select("node", "bucket")


def _tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each bucket into blocks and replicate members to their block's tiles (``row``, ``column``).

    The bucket's largest component needs no internal comparisons. Its blocks are numbered last and paired
    only with blocks of other components, so a large cluster with a few outliers takes linear time.
    """
    loads = members.groupBy("bucket", "component").agg(
        F.sum(_load(block_shingles)).alias("load")
    )
    layouts = loads.groupBy("bucket").agg(
        F.max(struct("load", "component"))["component"].alias("largest"),
        ceil(F.max("load") / block_shingles).alias("late_blocks"),
        ceil((F.sum("load") - F.max("load")) / block_shingles).alias("early_blocks"),
    )
    block_pairs = join_lookup(members, layouts, ["bucket"]).selectExpr(
        "bucket",
        "node",
        "component",
        "IF(component = largest, early_blocks + pmod(xxhash64(node), late_blocks), pmod(xxhash64(node), early_blocks))"
        " AS block",
        "explode(sequence(0, early_blocks + IF(component = largest, 0, late_blocks) - 1)) AS other",
    )
    return block_pairs.filter("block != other").selectExpr(
        "bucket",
        "least(block, other) AS row",
        "greatest(block, other) AS column",
        "node",
        "component",
    )


def _find_edges_in_tiles(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        shingle_sets = config.occurrences(tile["text"].to_pylist())
        edges = find_spanning_edges(
            shingle_sets, tile["component"].to_numpy(), config.threshold
        )
        return pa.table(
            dict(
                zip("ab", np.array(edges, dtype=np.int64).reshape(-1, 2).T, strict=True)
            )
        )

    return tiles.groupBy("bucket", "row", "column").applyInArrow(
        find_tile_edges, "a bigint, b bigint"
    )


def find_spanning_edges(
    sets: RaggedArray, components: np.ndarray, threshold: float
) -> list[tuple[int, int]]:
    """Return spanning forest edges over ``components``, connecting sets with Jaccard similarity >= ``threshold``."""
    uniques, codes = np.unique(sets.values, return_inverse=True)
    encoded_sets = RaggedArray(codes, sets.offsets)
    sizes = sets.lengths
    in_current_set, components, edges = (
        np.zeros(len(uniques), dtype=np.int32),
        components.copy(),
        [],
    )
    for i in range(len(sets) - 1):
        tail = slice(i + 1, None)
        tail_offset = sets.offsets[i + 1]
        is_candidate = components[tail] != components[i]
        if not is_candidate.any():
            continue
        in_current_set[encoded_sets[i]] = 1
        overlap = np.add.reduceat(
            in_current_set[codes[tail_offset:]], sets.offsets[i + 1 : -1] - tail_offset
        )
        in_current_set[encoded_sets[i]] = 0
        matched = np.unique(
            components[tail][
                is_candidate
                & (overlap / (sizes[i] + sizes[tail] - overlap) >= threshold)
            ]
        )
        edges += [(components[i], other) for other in matched]
        components[np.isin(components, matched)] = components[i]
    return edges
