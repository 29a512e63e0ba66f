"""File utilities for any file system Spark supports: local, HDFS or object store."""

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFiles:
    """Wrapper around the Hadoop FileSystem API for marker files, pointer files and listings."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.isFile(hadoop_path)

    def sizes(self, path: str) -> Iterator[int]:
        """Lazily yield the size in bytes of each file at or under a path."""
        fs, hadoop_path = self._resolve(path)
        statuses = fs.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            status = statuses.next()
            if status.isDirectory():
                yield from self.sizes(status.getPath().toString())
            else:
                yield status.getLen()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        fs, hadoop_path = self._resolve(pattern)
        return sorted(
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        )

    def any_match(self, pattern: str) -> str | None:
        """Return one path that matches a glob pattern, or None if there is no match."""
        fs, hadoop_path = self._resolve(pattern)
        matches = fs.globStatus(hadoop_path)
        return matches[0].getPath().toString() if matches else None

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def touch(self, path: str) -> None:
        """Create an empty marker file."""
        fs, hadoop_path = self._resolve(path)
        fs.create(hadoop_path).close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small file to a temporary path and rename it, so readers see no partial write."""
        fs, hadoop_path = self._resolve(path)
        temp_path = self._hadoop.Path(hadoop_path.getParent(), f"_draft-{uuid4().hex}")
        stream = fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        # FileSystem.rename does not overwrite an existing file.
        if fs.exists(hadoop_path):
            rename_enum = getattr(self._hadoop, "Options$Rename")
            options = self._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            file_context = self._hadoop.FileContext.getFileContext(
                fs.getUri(), self._conf
            )
            file_context.rename(temp_path, hadoop_path, options)
        elif not fs.rename(temp_path, hadoop_path):
            raise OSError(f"Could not move {temp_path} to {path}")

    def move(self, path: str, target: str) -> None:
        """Move a file or directory to ``target``, which must not exist."""
        fs, destination = self._resolve(target)
        fs.mkdirs(destination.getParent())
        if fs.exists(destination) or not fs.rename(self._resolve(path)[1], destination):
            raise OSError(f"Could not move {path} to {target}")

    def swap(self, staging_path: str, path: str, backup_path: str) -> None:
        """Replace ``path`` with a staged directory, keeping a backup and rolling back on error."""
        if self.exists(path):
            self.move(path, backup_path)
        try:
            self.move(staging_path, path)
        finally:
            if not self.exists(path) and self.exists(backup_path):
                self.move(backup_path, path)

    def remove(self, path: str) -> None:
        """Recursively delete a file or directory that the caller has just created."""
        fs, hadoop_path = self._resolve(path)
        fs.delete(hadoop_path, True)

    def _resolve(self, path: str):
        hadoop_path = self._hadoop.Path(path)
        fs = hadoop_path.getFileSystem(self._conf)
        return fs, fs.makeQualified(hadoop_path)
