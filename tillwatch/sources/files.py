"""Folder operations built on the Hadoop FileSystem API, so paths can be on any shared storage.

Publishing relies on an atomic folder rename, as Spark's own streaming checkpoints do.
"""

from collections.abc import Callable, Container, Iterator
from contextlib import contextmanager
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def uri(self) -> str:
        """Return the fully qualified URI, as required by the catalog."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of entries matching a glob pattern."""
        return sorted(entry.getPath().getName() for entry in self._glob(pattern))

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, without fetching the other names."""
        entries = self._glob(pattern)
        return entries[-1].getPath().getName() if entries else None

    def last_in_series(self, format_name: Callable[[int], str], start: int) -> int:
        """Return the last number in a contiguous sequence of entries after ``start``.

        Uses exponential search to avoid listing the folder.
        """
        last, step = start, 1
        while step:
            if (self / format_name(last + step)).exists():
                last, step = last + step, 2 * step
            else:
                step //= 2
        return last

    def numbers(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of entries named ``<prefix><number>``, in ascending order."""
        return sorted(
            int(name.removeprefix(prefix)) for name in self.names(f"{prefix}[0-9]*")
        )

    def count(self, pattern: str = "*") -> int:
        """Count the entries matching a glob pattern."""
        return len(self._glob(pattern))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file from the folder."""
        fs, path = (self / name)._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file to the folder, failing if it already exists."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small binary file to the folder, failing if it already exists."""
        fs, path = (self / name)._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        """Rename the folder, raising ``FileExistsError`` if the target exists."""
        fs, source = self._resolve()
        _, destination = target._resolve()
        if fs.exists(destination):
            raise FileExistsError(target.path)
        fs.mkdirs(destination.getParent())
        if not fs.rename(source, destination):
            raise OSError(f"could not move {self.path} to {target.path}")

    @contextmanager
    def publishing(self, name: str) -> Iterator["NewFolder"]:
        """Yield a hidden staging folder, then atomically rename it to ``name`` on success.

        If the block fails, the staging folder is deleted and nothing is published.
        """
        staging = NewFolder(self / "_drafts", "draft")
        try:
            yield staging
            staging.move_to(self / name)
        except Exception:
            staging.discard()
            raise
        staging.path = (self / name).path

    def _glob(self, pattern: str):
        fs, path = (self / pattern)._resolve()
        return fs.globStatus(path) or []

    def _resolve(self):
        path_class, hadoop_conf = _get_hadoop_path_class_and_conf(self.spark)
        path = path_class(self.path)
        return path.getFileSystem(hadoop_conf), path


class NewFolder(Folder):
    """A randomly named folder owned by the current run. Only these folders support deletion."""

    def __init__(self, parent: Folder, prefix: str):
        self.name = f"{prefix}_{uuid4().hex[:16]}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def discard(self) -> None:
        """Delete the folder recursively."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def discard_all_but(self, names_to_keep: Container[str]) -> None:
        """Delete all entries in the folder except those in ``names_to_keep``."""
        for name in self.names():
            if name not in names_to_keep:
                fs, path = (self / name)._resolve()
                fs.delete(path, True)


@lru_cache(maxsize=4)
def _get_hadoop_path_class_and_conf(spark: SparkSession):
    return (
        getattr(spark._jvm, "org.apache.hadoop.fs.Path"),
        spark._jsc.hadoopConfiguration(),
    )
