"""Folder operations on any Hadoop-compatible file system (HDFS, object stores, local disk)."""

from collections.abc import Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

_MAX_PARALLEL_MOVES = 32


class HadoopFileSystem:
    """Thin wrapper around the Hadoop FileSystem operations that the DataFrame API does not expose."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()

    def _open(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._settings), path

    def exists(self, location: str) -> bool:
        fs, path = self._open(location)
        return fs.exists(path)

    def is_file(self, location: str) -> bool:
        fs, path = self._open(location)
        return fs.isFile(path)

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        fs, path = self._open(folder)
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def make_folder(self, folder: str) -> None:
        fs, path = self._open(folder)
        fs.mkdirs(path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. An existing target is never overwritten."""
        fs, path = self._open(source)
        if self.exists(target) or not fs.rename(path, self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def move_rows(self, source: str, table_path: str) -> None:
        """Move part files into a table. File names are unique, and an interrupted move is safe to retry.

        Files are moved in parallel because each move is a copy on an object store.
        """
        part_files = [name for name in self.names(source) if name.startswith("part-")]
        with ThreadPoolExecutor(_MAX_PARALLEL_MOVES) as pool:
            list(
                pool.map(
                    lambda name: self.move(f"{source}/{name}", f"{table_path}/{name}"),
                    part_files,
                )
            )

    def read_text(self, location: str) -> str:
        fs, path = self._open(location)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, location: str, text: str) -> None:
        """Create a small text file. An existing file is never overwritten."""
        fs, path = self._open(location)
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class TempFolderManager:
    """Creates uniquely named temporary folders and deletes only those it created."""

    def __init__(self, spark: SparkSession):
        self._files = HadoopFileSystem(spark)
        self._made: list[str] = []

    def make(self, parent: str, prefix: str) -> str:
        folder = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._files.make_folder(folder)
        self._made.append(folder)
        return folder

    def remove_all(self, keep: Collection[str] = ()) -> None:
        for folder in [created for created in self._made if created not in keep]:
            fs, path = self._files._open(folder)
            fs.delete(path, True)
            self._made.remove(folder)


@contextmanager
def workspace(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary folder under ``parent`` that is hidden from table readers and deleted on exit."""
    temp_folders = TempFolderManager(spark)
    try:
        yield temp_folders.make(parent, "_work")
    finally:
        temp_folders.remove_all()
