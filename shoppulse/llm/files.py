"""Binary files as tasks read and write them, on the file systems that Arrow knows: file, hdfs, s3, gs and abfs."""

from __future__ import annotations

from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """The file system and path of a URI as Hadoop writes it."""
    scheme, rest = uri.split(":", 1)
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def open_for_read(uri: str) -> pa.NativeFile:
    system, path = resolve_uri(uri)
    return system.open_input_file(path)


def open_for_write(uri: str) -> pa.NativeFile:
    system, path = resolve_uri(uri)
    return system.open_output_stream(path, compression=None)


def read_ids(
    file: pa.NativeFile, first: int, count: int, id_type: np.dtype
) -> np.ndarray:
    """``count`` ids of a flat file from the place ``first`` on. A file that ends before is an error."""
    return np.frombuffer(
        file.read_at(count * id_type.itemsize, first * id_type.itemsize), id_type, count
    )
