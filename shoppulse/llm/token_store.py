"""Binary storage for a tokenized corpus, with an index of about two bytes per document when doc_ids are dense.

A store is a directory of shards plus a Parquet ``manifest`` table that lists them in order. Each shard has two files:

* ``<name>.ids``: the concatenated token ids of its documents, as little-endian 16- or 32-bit integers;
* ``<name>.index``: a header, followed by the document offsets into that array and the ascending doc_ids,
  both Elias-Fano encoded.

Each task attempt writes to unique filenames, and the manifest contains only output committed by Spark.
Orphaned files from failed or retried tasks are therefore never read.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from shoppulse.llm.elias_fano import EliasFano
from shoppulse.llm.files import open_for_read, open_for_write, read_ids
from shoppulse.llm.ragged import RaggedArray, lengths_to_offsets
from shoppulse.llm.tokenizer import Encoding, ids_to_arrow
from shoppulse.llm.workers import iter_chunk_slices, prepare_workers, encode_utf8
from shoppulse.locations import Location
from shoppulse.operators.ordered import OrderedGroups, running_sum
from shoppulse.plans.lineage import scratch_tables
from shoppulse.session import shuffle_partitions

MAGIC = b"TOKEF001"
READ_BATCH_DOCUMENTS = 4096
READ_BATCH_TOKENS = 1 << 20
# Header fields: magic bytes, bytes per token id, number of null doc_ids, minimum doc_id.
_HEADER = struct.Struct("<8sBIq")
_EncodedBatch = tuple[pa.Array, RaggedArray]


def write_token_store(
    docs: DataFrame, path: str, encoding: Encoding, shard_tokens: int = 1 << 27
) -> None:
    """Tokenize ``docs`` and write them in ascending ``doc_id`` order to ``path``, which must be new or empty.

    Null ids sort first, and ties are broken by a hash of the text. Null or empty text is stored as just the
    end-of-document token. Other columns are not stored. A new shard is started after about ``shard_tokens`` tokens.
    """
    spark = docs.sparkSession
    store_dir = Location(spark, path)
    if store_dir.names():
        raise FileExistsError(f"{path} is not empty")
    prepare_workers(spark)
    uri = store_dir.create().uri()
    id_type = encoding.narrowest_type()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            (batch["doc_id"][chunk], encoding.encode(batch["text"][chunk].to_pylist()))
            for batch in batches
            for chunk in iter_chunk_slices(batch["text"])
        )
        for shard_index, first_batch in enumerate(encoded):
            shard_name = f"shard-{TaskContext.get().partitionId():08d}-{shard_index:06d}-{uuid.uuid4().hex}"
            counts = _write_shard(
                f"{uri}/{shard_name}",
                chain([first_batch], encoded),
                id_type,
                shard_tokens,
            )
            yield pa.RecordBatch.from_pylist([{"shard": shard_name, **counts}])

    sort_keys = ["doc_id", "text_hash"]
    projected = docs.select(
        col("doc_id").cast("bigint"), encode_utf8("text").alias("text")
    )
    sorted_docs = (
        projected.withColumn("text_hash", xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with scratch_tables(spark) as materialize:
        shards = materialize(
            sorted_docs.mapInArrow(
                write_partition, "shard string, n_docs bigint, n_tokens bigint"
            )
        )
        totals = OrderedGroups.of(
            shards.withColumn("store", lit(0)), ["store"], ["shard"]
        ).scan(docs=running_sum(col("n_docs")), tokens=running_sum(col("n_tokens")))
        manifest = totals.rows.selectExpr(
            *shards.columns, "docs - n_docs AS first_doc", "tokens - n_tokens AS start"
        )
        manifest.write.parquet((store_dir / "manifest").path)


def _write_shard(
    stem: str, encoded: Iterator[_EncodedBatch], id_type: np.dtype, shard_tokens: int
) -> dict[str, int]:
    """Write batches from ``encoded`` until the shard is full or the input ends, and return document and token counts."""
    doc_ids, lengths, n_tokens = [], [], 0
    with open_for_write(f"{stem}.ids") as file:
        for batch_doc_ids, token_ids in encoded:
            file.write(token_ids.values.astype(id_type).tobytes())
            doc_ids.append(batch_doc_ids.drop_null().to_numpy().copy())
            lengths.append(token_ids.lengths)
            n_tokens += len(token_ids.values)
            if n_tokens >= shard_tokens:
                break
    doc_ids = np.concatenate(doc_ids)
    lengths = np.concatenate(lengths)
    min_doc_id = int(doc_ids[0]) if len(doc_ids) else 0
    with open_for_write(f"{stem}.index") as file:
        file.write(
            _HEADER.pack(
                MAGIC, id_type.itemsize, len(lengths) - len(doc_ids), min_doc_id
            )
        )
        file.write(EliasFano.encode(lengths_to_offsets(lengths)).to_bytes())
        file.write(EliasFano.encode((doc_ids - min_doc_id).view(np.uint64)).to_bytes())
    return {"n_docs": len(lengths), "n_tokens": n_tokens}


@dataclass(frozen=True)
class TokenShard:
    """Random-access reader for one shard. It needs no Spark session, so it can be used in a training data loader."""

    stem: str
    id_type: np.dtype
    n_nameless: int
    least_doc_id: int
    boundaries: EliasFano
    doc_id_steps: EliasFano

    @classmethod
    def open(cls, stem: str) -> TokenShard:
        """Load a shard's index. ``stem`` is the shard's URI without a file extension."""
        with open_for_read(f"{stem}.index") as file:
            magic, id_bytes, n_null_ids, min_doc_id = _HEADER.unpack(
                file.read(_HEADER.size)
            )
            if magic != MAGIC:
                raise ValueError(f"{stem}.index is not the index of a token shard")
            return cls(
                stem,
                np.dtype(f"<u{id_bytes}"),
                n_null_ids,
                min_doc_id,
                EliasFano.read(file),
                EliasFano.read(file),
            )

    def __len__(self) -> int:
        return self.boundaries.length - 1

    def __getitem__(self, position: int) -> np.ndarray:
        """Read the token ids of the document at ``position``."""
        start, end = self.boundaries.select([position, position + 1]).tolist()
        with open_for_read(f"{self.stem}.ids") as file:
            return read_ids(file, start, end - start, self.id_type)

    def doc_ids(self, positions: np.ndarray) -> pa.Array:
        has_doc_id = positions >= self.n_nameless
        id_offsets = np.zeros(len(positions), dtype=np.uint64)
        id_offsets[has_doc_id] = self.doc_id_steps.select(
            positions[has_doc_id] - self.n_nameless
        )
        return pa.array(id_offsets.view(np.int64) + self.least_doc_id, mask=~has_doc_id)

    def batches(self, base_offset: int) -> Iterator[pa.RecordBatch]:
        """Yield all documents in batches of bounded size. ``base_offset`` is the shard's global token offset."""
        with open_for_read(f"{self.stem}.ids") as file:
            batch_start = 0
            while batch_start < len(self):
                positions = np.arange(
                    batch_start, min(batch_start + READ_BATCH_DOCUMENTS, len(self)) + 1
                )
                offsets = self.boundaries.select(positions).astype(np.int64)
                offsets = offsets[
                    : max(np.searchsorted(offsets, offsets[0] + READ_BATCH_TOKENS), 2)
                ]
                token_ids = RaggedArray(
                    read_ids(file, offsets[0], offsets[-1] - offsets[0], self.id_type),
                    offsets - offsets[0],
                )
                columns = [
                    self.doc_ids(positions[: len(token_ids)]),
                    base_offset + offsets[:-1],
                    token_ids.lengths,
                    ids_to_arrow(token_ids),
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "start", "n_tokens", "ids"]
                )
                batch_start += len(token_ids)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
    prepare_workers(spark)
    store_dir = Location(spark, path)
    uri = store_dir.uri()

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from TokenShard.open(f"{uri}/{entry['shard']}").batches(
                    entry["start"]
                )

    manifest = spark.read.parquet((store_dir / "manifest").path).repartition(
        shuffle_partitions(spark)
    )
    return manifest.mapInArrow(
        read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
