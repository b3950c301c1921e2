"""File-based tables stored as numbered commit folders: ``<table>/commit=<n>/part-*``.

Commits are atomic: each is written to a hidden staging folder and then renamed, so readers never see
a partial commit and an interrupted job leaves the table unchanged. Writing an existing commit number
is a no-op, which makes micro-batch replay idempotent. Reading with ``before`` gives a replay the same
rows as the first attempt. A table supports one writer at a time. ``read_table`` reads any table type.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from shoppulse.locations import Location
from shoppulse.plans.lineage import cached
from shoppulse.plans.pruning import build_bucket_filter, build_range_filter

COMMIT_COLUMN = "commit"
MERGED = "merged"
DELETED_COLUMN = "is_deleted"
BUCKET_COLUMN = "key_bucket"
NUM_BUCKETS = 1024
METADATA_FILE = "_table.json"


class Layer(NamedTuple):
    """A table data folder: a commit at level 0, or a compaction of layers up to ``number`` at higher levels."""

    number: int
    level: int = 0

    @classmethod
    def parse(cls, name: str) -> Layer | None:
        match = re.fullmatch(rf"(?:{COMMIT_COLUMN}|{MERGED}(\d+))=(-?\d+)", name)
        return match and cls(int(match[2]), int(match[1] or 0))

    @property
    def kind(self) -> str:
        return f"{MERGED}{self.level}" if self.level else COMMIT_COLUMN


class Table:
    """Base class that handles the schema, file format and atomic commits for all table types."""

    def __init__(
        self,
        folder: Location,
        schema: str | StructType,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.folder = folder
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self.file_format = file_format
        self.options = dict(options or {})
        self.partition_by = list(partition_by)
        self._written: list[Layer] = []

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to commit ``before``."""
        return self._load(
            [self._folder_of(layer) for layer in self._live_layers(before)]
        )

    def create(self) -> None:
        """Create the empty table, unless it exists. A different table in its place is an error."""
        metadata = {
            "kind": type(self).__name__,
            "schema": self.schema.toDDL(),
            "settings": self._settings(),
        }
        if not (self.folder / METADATA_FILE).exists():
            self.folder.add_file(METADATA_FILE, json.dumps(metadata))
        elif json.loads((self.folder / METADATA_FILE).read_text()) != metadata:
            raise ValueError(f"{self.folder.path} already holds a different table")

    def commits(self, before: int | None = None) -> list[int]:
        """Return the completed commit numbers in ascending order."""
        return [layer.number for layer in self._layers(before) if not layer.level]

    def next_commit(self) -> int:
        return max(self.commits(), default=-1) + 1

    def commit_folder(self, commit_number: int) -> Location:
        return self._folder_of(Layer(commit_number))

    def read_commit(self, commit_number: int) -> DataFrame:
        """Read the rows written by a single commit."""
        return self._load([self.commit_folder(commit_number)])

    def superseded(self) -> list[Location]:
        """Return the folders no longer needed to read the table or replay the latest commit."""
        layers = self._layers(None)
        required_layers = self._live_layers(None) + self._live_layers(
            before=self.next_commit() - 1
        )
        return [
            self._folder_of(layer) for layer in layers if layer not in required_layers
        ]

    def _live_layers(self, before: int | None) -> list[Layer]:
        """Return the layers that make up the table prior to commit ``before``."""
        return self._layers(before)

    def _settings(self) -> dict:
        return {"file_format": self.file_format, "options": self.options}

    def _layers(self, before: int | None) -> list[Layer]:
        layers = filter(None, map(Layer.parse, self.folder.names()))
        return sorted(
            layer for layer in layers if before is None or layer.number < before
        )

    def _folder_of(self, layer: Layer) -> Location:
        return self.folder / f"{layer.kind}={layer.number}"

    def _commit(self, rows: DataFrame, commit_number: int | None) -> None:
        self._write(
            rows, Layer(self.next_commit() if commit_number is None else commit_number)
        )

    def _write(self, rows: DataFrame, layer: Layer) -> None:
        self.create()
        if not self._folder_of(layer).exists():
            staging = self.folder.draft()
            rows.write.save(
                staging.path,
                self.file_format,
                partitionBy=self.partition_by,
                **self.options,
            )
            staging.rename_to(self._folder_of(layer))
            self._written.append(layer)

    def _load(
        self,
        folders: Sequence[Location],
        schema: StructType | None = None,
        **options: str,
    ) -> DataFrame:
        schema = schema or self.schema
        spark = self.folder.spark
        if not folders:
            null_exprs = [
                f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
                for field in schema
            ]
            return spark.range(0).selectExpr(*null_exprs).limit(0)
        paths = [folder.path for folder in folders]
        return spark.read.load(
            paths, self.file_format, schema, **self.options, **options
        )

    def _discard_own(self, keep: Sequence[Layer]) -> None:
        """Delete the layers this instance wrote, except those in ``keep``. Layers from earlier runs are untouched."""
        for layer in [layer for layer in self._written if layer not in keep]:
            self._folder_of(layer).remove()
            self._written.remove(layer)


class AppendTable(Table):
    """An append-only table whose folder can be read directly by any Spark reader."""

    def append(self, rows: DataFrame, commit_number: int | None = None) -> None:
        self._commit(rows.to(self.schema), commit_number)

    def append_missing(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows whose ``keys`` are not already in the table."""
        self.append(rows.join(self.read().select(*keys), list(keys), "left_anti"))


class SnapshotTable(Table):
    """A table in which each commit is a full snapshot and reads return the latest one."""

    def replace(self, rows: DataFrame, commit_number: int | None = None) -> None:
        """Commit ``rows`` as a new snapshot, retaining the previous one for in-flight readers and replay."""
        self._commit(rows.to(self.schema), commit_number)
        self._discard_own(keep=self._written[-2:])

    def _live_layers(self, before: int | None) -> list[Layer]:
        return self._layers(before)[-1:]


class KeyedTable(Table):
    """A merge-on-read table with one row per key. Commits store only changes; the latest row or tombstone wins.

    Keys must not be null. If one is a time column, list it first so that lookups can skip files
    outside the requested time ranges. Keys without a useful sort order, such as words, can be
    ``hashed`` into buckets instead, so that lookups skip files with no matching bucket.

    Once a level has ``compact_every`` layers, they are compacted into one layer at the next level,
    sorted by key or bucket. This tiered compaction limits both the folder count and write
    amplification. During compaction, ``retain`` can filter out rows that are no longer needed.
    """

    def __init__(
        self,
        folder: Location,
        schema: str | StructType,
        keys: Sequence[str],
        compact_every: int = 16,
        retain: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        hashed: bool = False,
    ):
        if compact_every < 2:
            raise ValueError(f"compact_every must be at least 2, not {compact_every}")
        super().__init__(folder, schema)
        self.keys = list(keys)
        self.compact_every = compact_every
        self.retain = retain
        self.hashed = hashed

    def read(
        self,
        before: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the latest row per key. ``narrow`` filters by key before the expensive merge of commits."""
        layers = self._live_layers(before)
        if not layers:
            return self._load([])
        return (
            self._newest_changes(layers, narrow)
            .filter(f"NOT {DELETED_COLUMN}")
            .select(*self.schema.names)
        )

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows whose key appears in ``keys_df``."""

        def filter_by_keys(changes_df: DataFrame) -> DataFrame:
            pruning_filter = (
                build_bucket_filter(keys_df, self._bucket(), BUCKET_COLUMN)
                if self.hashed
                else build_range_filter(keys_df, self.keys[0])
            )
            return changes_df.filter(pruning_filter).join(
                keys_df.select(*self.keys).distinct(), self.keys, "left_semi"
            )

        return self.read(before, filter_by_keys)

    def upsert(
        self,
        rows: DataFrame,
        commit_number: int | None = None,
        delete_if: Column | None = None,
    ) -> None:
        """Upsert ``rows``, which must be unique by key. Rows matching ``delete_if`` delete their key."""
        commit_number = self.next_commit() if commit_number is None else commit_number
        self._compact(before=commit_number)
        is_deleted = (
            lit(False) if delete_if is None else coalesce(delete_if, lit(False))
        )
        if self.hashed:
            rows = rows.withColumn(BUCKET_COLUMN, self._bucket())
        self._commit(
            rows.withColumn(DELETED_COLUMN, is_deleted).to(self._stored_schema()),
            commit_number,
        )

    def merge(
        self,
        partial_df: DataFrame,
        commit_number: int,
        *aggs: Column,
        delete_if: Column | None = None,
    ) -> None:
        """Merge ``partial_df`` into the stored rows by key, using one aggregate in ``aggs`` per non-key column."""
        with cached(partial_df, only_if=bool(self._layers(before=commit_number))):
            combined_df = self.lookup(partial_df, before=commit_number).unionByName(
                partial_df
            )
            self.upsert(
                combined_df.groupBy(*self.keys).agg(*aggs), commit_number, delete_if
            )

    def revise(self, old_df: DataFrame, new_df: DataFrame, commit_number: int) -> None:
        """Replace the stored rows in ``old_df`` with ``new_df``, writing only the differences."""
        values = struct(*(name for name in self.schema.names if name not in self.keys))
        old_df = old_df.to(self.schema).select(*self.keys, values.alias("_old"))
        new_df = new_df.to(self.schema).select(*self.keys, values.alias("_new"))
        changes_df = old_df.join(new_df, self.keys, "full").filter(
            "_old IS DISTINCT FROM _new"
        )
        self.upsert(
            changes_df.select("*", "_new.*"),
            commit_number,
            delete_if=col("_new").isNull(),
        )

    def _settings(self) -> dict:
        return (
            {"keys": self.keys, "hashed": True} if self.hashed else {"keys": self.keys}
        )

    def _bucket(self) -> Column:
        keys = (col(name).cast(self.schema[name].dataType) for name in self.keys)
        return pmod(xxhash64(*keys), lit(NUM_BUCKETS)).cast("int")

    def _stored_schema(self) -> StructType:
        stored_schema = StructType(list(self.schema)).add(DELETED_COLUMN, "boolean")
        return (
            stored_schema.add(BUCKET_COLUMN, "integer")
            if self.hashed
            else stored_schema
        )

    def _live_layers(self, before: int | None) -> list[Layer]:
        """Return the layers not superseded by compaction, newest first."""
        live: list[Layer] = []
        for layer in reversed(self._layers(before)):
            if not live or layer.level >= live[-1].level:
                live.append(layer)
        return live

    def _newest_changes(
        self, layers: Sequence[Layer], narrow: Callable[[DataFrame], DataFrame] | None
    ) -> DataFrame:
        """Return the latest change per key in ``layers``, including tombstones."""
        level_dfs = []
        for kind, level_layers in groupby(layers, key=lambda layer: layer.kind):
            folders = [self._folder_of(layer) for layer in level_layers]
            schema = self._stored_schema().add(kind, "long")
            level_dfs.append(
                self._load(
                    folders, schema, basePath=self.folder.path
                ).withColumnRenamed(kind, COMMIT_COLUMN)
            )
        changes_df = reduce(DataFrame.unionByName, level_dfs)
        if narrow is not None:
            changes_df = narrow(changes_df)
        if len(layers) == 1:
            return changes_df.drop(COMMIT_COLUMN)
        value_cols = [
            name for name in self._stored_schema().names if name not in self.keys
        ]
        return changes_df.groupBy(*self.keys).agg(
            *(max_by(name, COMMIT_COLUMN).alias(name) for name in value_cols)
        )

    def _compact(self, before: int) -> None:
        live = previously_live = self._live_layers(before)
        while (
            len(tier := [layer for layer in live if layer.level == live[0].level])
            >= self.compact_every
        ):
            changes_df = self.retain(self._newest_changes(tier, narrow=None))
            if tier == live:
                # Tombstones can be dropped because no older layers remain for them to mask.
                changes_df = changes_df.filter(f"NOT {DELETED_COLUMN}")
            compacted_layer = Layer(tier[0].number, tier[0].level + 1)
            sort_cols = [BUCKET_COLUMN, *self.keys] if self.hashed else self.keys
            self._write(
                changes_df.repartitionByRange(*sort_cols).sortWithinPartitions(
                    *sort_cols
                ),
                compacted_layer,
            )
            live = [compacted_layer, *live[len(tier) :]]
        if live != previously_live:
            # In-flight readers may still need the input layers, so retain them until the next compaction.
            self._discard_own(keep=previously_live + live)


def append_by_tag(
    rows: DataFrame, tag_col: str, tables: Mapping[str, AppendTable], commit_number: int
) -> None:
    """Append each row to the table mapped to its ``tag_col`` value, in one pass. The tables must share a schema."""
    pending_tables = {
        tag: table
        for tag, table in tables.items()
        if not table.commit_folder(commit_number).exists()
    }
    if not pending_tables:
        return
    first_table = next(iter(pending_tables.values()))
    staging = first_table.folder.draft()
    route = array_position(lit(list(pending_tables)), col(tag_col))
    rows.to(first_table.schema).withColumn("route", route).filter(
        "route > 0"
    ).write.parquet(staging.path, partitionBy="route")
    for route_index, table in enumerate(pending_tables.values(), 1):
        table.create()
        (staging / f"route={route_index}").create().rename_to(
            table.commit_folder(commit_number)
        )
    staging.remove()


def read_all(tables: Iterable[Table]) -> DataFrame:
    """Read and union tables that share a schema."""
    return reduce(DataFrame.unionByName, (table.read() for table in tables))


def open_table(folder: Location) -> Table:
    """Open the table in ``folder`` as the type recorded in its metadata."""
    metadata = json.loads((folder / METADATA_FILE).read_text())
    table_cls = {cls.__name__: cls for cls in (AppendTable, SnapshotTable, KeyedTable)}[
        metadata["kind"]
    ]
    return table_cls(folder, metadata["schema"], **metadata["settings"])


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of the table at ``path``, such as ``<output folder>/rankings``."""
    return open_table(Location(spark, path)).read()
