"""Assign documents to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child is scored as ``ln(u) / weight``, where u is a hash of the key and the child's
name, and the highest score is selected. Children are chosen in proportion to their weights, and each
score is independent of the others (straw buckets from Weil et al., "CRUSH", 2006). When weights change,
a row therefore only moves into a subtree that gained weight or out of one that lost weight.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    from_json,
    lit,
    ln,
    monotonically_increasing_id,
    struct,
    transform,
    xxhash64,
)

from shoppulse.llm.columns import hash_to_unit_interval
from shoppulse.operators.ordered import OrderedGroups, row_number
from shoppulse.plans.lineage import stage

_LEVELS = ("region", "rack", "number")


@dataclass(frozen=True)
class Shard:
    number: int
    region: str
    rack: str
    weight: float = 1.0
    """Relative capacity; 0 drains the shard. The weight of a rack or region is the sum of its shard weights."""


@dataclass(frozen=True)
class ShardTree:
    shards: tuple[Shard, ...]
    seed: int = 0

    def __post_init__(self):
        weights = [shard.weight for shard in self.shards]
        if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
            raise ValueError(
                "weights must be finite and not negative, and one must be positive"
            )
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("shard numbers must be unique")

    @classmethod
    def uniform(
        cls, regions: int, racks_per_region: int, shards_per_rack: int
    ) -> ShardTree:
        """Build a tree of equally weighted shards, numbered from 0."""
        racks = [
            (f"region-{region}", f"rack-{rack}")
            for region in range(regions)
            for rack in range(racks_per_region)
        ]
        return cls(
            tuple(
                Shard(n, *racks[n // shards_per_rack])
                for n in range(len(racks) * shards_per_rack)
            )
        )

    def grown(self, weight: float = 1.0) -> ShardTree:
        """Return a copy with one more shard in a new region, so only the rows assigned to the new shard move."""
        number = max(shard.number for shard in self.shards) + 1
        return replace(
            self,
            shards=(
                *self.shards,
                Shard(number, f"region-of-shard-{number}", "rack-0", weight),
            ),
        )

    def reweighted(self, number: int, weight: float) -> ShardTree:
        """Return a copy with one shard's weight updated, which also changes the weights of its rack and region."""
        shards = (
            replace(shard, weight=weight) if shard.number == number else shard
            for shard in self.shards
        )
        return replace(self, shards=tuple(shards))

    def shard_of(self, key: Column) -> Column:
        """Return the shard number for ``key``. Keys are hashed as strings, and all null keys map to the same shard."""
        subtree_type = "int"
        for _ in _LEVELS:
            subtree_type = (
                f"array<struct<name: string, weight: double, below: {subtree_type}>>"
            )
        active_shards = [shard for shard in self.shards if shard.weight > 0]
        subtree = from_json(
            lit(json.dumps(_build_subtree(active_shards, 0))), subtree_type
        )

        def score_child(child: Column) -> Column:
            unit_hash = hash_to_unit_interval(
                xxhash64(lit(self.seed), key.cast("string"), child["name"])
            )
            return struct(
                (ln(unit_hash) / child["weight"]).alias("length"),
                child["below"].alias("below"),
            )

        for _ in _LEVELS:
            subtree = array_max(transform(subtree, score_child))["below"]
        return subtree


def _build_subtree(shards: Sequence[Shard], level: int) -> list[dict] | int:
    if level == len(_LEVELS):
        return shards[0].number
    group_key = attrgetter(*_LEVELS[: level + 1])
    groups = [
        list(group)
        for _, group in groupby(sorted(shards, key=group_key), key=group_key)
    ]
    return [
        {
            "name": json.dumps(group_key(group[0])),
            "weight": sum(shard.weight for shard in group),
            "below": _build_subtree(group, level + 1),
        }
        for group in groups
    ]


def assign_shards(docs: DataFrame, tree: ShardTree) -> DataFrame:
    """Add ``shard``, derived from ``doc_id``, and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the id, so a sequential read returns documents in pseudorandom order. Rows with
    the same id (including null) get consecutive slots in one shard. Large shards are numbered across multiple tasks.
    """
    key = col("doc_id")
    assigned = docs.select(
        struct(*docs.drop("shard", "slot")).alias("row"),
        tree.shard_of(key).alias("shard"),
        xxhash64(lit(tree.seed), key.cast("string")).alias("turn"),
        monotonically_increasing_id().alias("arrival"),
    )
    numbered = (
        OrderedGroups.of(stage(assigned), ["shard"], ["turn", "arrival"])
        .scan(place=row_number())
        .rows
    )
    return numbered.select("row.*", "shard", (col("place") - 1).alias("slot"))


def write_shards(docs: DataFrame, tree: ShardTree, path: str) -> None:
    """Write ``docs`` to a new directory as Parquet partitioned by ``shard``. Each file holds a sorted range of slots."""
    sorted_docs = (
        assign_shards(docs, tree)
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )
    sorted_docs.write.partitionBy("shard").parquet(path)
