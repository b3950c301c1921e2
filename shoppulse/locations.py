"""File and directory operations on any file system that Spark can access."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession

from shoppulse.session import is_local


@dataclass(frozen=True)
class Location:
    """A path or URI, resolved through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it doesn't exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return [status.getPath().getName() for status in fs.listStatus(path)]

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def create(self) -> Location:
        """Create this directory if it doesn't exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)
        return self

    def draft(self) -> Location:
        """Return a unique temporary path in this directory, hidden from Spark readers, for write-then-rename."""
        return self / f"_draft-{uuid.uuid4().hex}"

    def rename_to(self, target: Location) -> None:
        """Rename to ``target``, raising ``FileExistsError`` rather than overwriting an existing path."""
        fs, path = self._resolve()
        if target.exists():
            raise FileExistsError(target.path)
        if not fs.rename(path, target._resolve()[1]):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)

    def add_file(self, name: str, content: str | bytes) -> Location:
        """Atomically write a small new file to this directory."""
        temp_file = self.draft()
        fs, path = temp_file._resolve()
        with closing(fs.create(path, False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)
        temp_file.rename_to(self / name)
        return self / name

    def read_text(self) -> str:
        fs, path = self._resolve()
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def get_shared_folder(spark: SparkSession) -> Location:
    """This application's folder below ``spark.checkpoint.dir``, which every executor can reach.

    A local session without the setting gets a temporary folder. A cluster without it is refused,
    because a folder on one machine would not survive the loss of that machine.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(
            checkpoint_dir or tempfile.mkdtemp(prefix="shoppulse-")
        )
    return Location(spark, context.getCheckpointDir())


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> Location:
    """Return the location of ``out_dir``, or a unique path under the shared directory if it is None."""
    if out_dir is None:
        return get_shared_folder(spark) / f"job-{uuid.uuid4().hex}"
    return Location(spark, out_dir)
