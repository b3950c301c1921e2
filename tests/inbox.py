"""An input folder that tests write rows to, one Parquet file at a time."""

from __future__ import annotations

import os
import time
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shoppulse.sources.logs import Log

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class Inbox:
    def __init__(self, folder: Path):
        self.folder = folder
        self.path = str(folder)
        self._created = time.time() - 3600

    def deliver(self, log: Log, rows: Sequence[tuple]) -> str:
        """Write ``rows`` to a file with a later mtime than the other files of ``log``, and return the data folder."""
        log_dir = self.folder / f"{log.name}.parquet"
        log_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(log_dir.iterdir()))
        schema = pa.schema(
            [
                (name, ARROW_TYPES[sql_type])
                for name, sql_type in map(str.split, log.schema.split(","))
            ]
        )
        file = log_dir / f"part-{file_index:03d}.parquet"
        pq.write_table(
            pa.Table.from_pylist(
                [dict(zip(schema.names, row, strict=True)) for row in rows], schema
            ),
            file,
        )
        os.utime(file, (self._created + file_index, self._created + file_index))
        return self.path

    def deliver_part(
        self, logs: Mapping[Log, Sequence[tuple]], part: int = 0, of: int = 1
    ) -> str:
        """Split each log into ``of`` equal chunks and write the chunk at index ``part``."""
        for log, rows in logs.items():
            self.deliver(
                log, rows[len(rows) * part // of : len(rows) * (part + 1) // of]
            )
        return self.path
