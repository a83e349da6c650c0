"""File and directory operations on any file system that Spark is configured to access."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rpartition("/")[2]


@contextmanager
def batched_listing(spark: SparkSession) -> Iterator[None]:
    """Temporarily run file listing with one task per core instead of one per directory.

    Has no effect if the session already sets the listing parallelism.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None):
        yield
        return
    spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_LISTING_PARALLELISM_KEY)


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which resolves the same way on every machine."""
        return self._fs.makeQualified(self._path(path)).toString()

    def depth(self, path: str) -> int:
        """Return the number of components in the absolute path."""
        return self._fs.makeQualified(self._path(path)).depth()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.getFileStatus(self._path(path)).isDirectory()

    def children(self, directory: str) -> list[str]:
        """Return the sorted paths of a directory's non-hidden entries, or ``[]`` if it is missing."""
        if not self.exists(directory):
            return []
        return self._visible(self._fs.listStatus(self._path(directory)))

    def first_line(self, path: str) -> str:
        """Read the first line of a plain or gzipped text file, stripping any byte-order mark."""
        io = self._jvm.java.io
        stream = self._fs.open(self._path(path))
        try:
            if path.endswith(".gz"):
                stream = self._jvm.java.util.zip.GZIPInputStream(stream)
            reader = io.BufferedReader(io.InputStreamReader(stream, "UTF-8"))
            return (reader.readLine() or "").removeprefix("\N{BYTE ORDER MARK}")
        finally:
            stream.close()

    def write_line(self, path: str, line: str) -> None:
        """Create a single-line text file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(bytearray(line + "\n", "utf-8"))
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def claim(self, staging_dir: str, target: str) -> None:
        """Rename a uniquely named staging directory to a target that concurrent writers race for.

        Only one writer succeeds; the rest get ``FileExistsError`` and keep their staging directory.
        """
        self.rename(staging_dir, target)
        # If the target is created after the existence check, Hadoop moves the source inside it.
        if self.exists(nested_path := f"{target}/{base_name(staging_dir)}"):
            self.rename(nested_path, staging_dir)
            raise FileExistsError(target)

    def remove(self, path: str) -> None:
        """Recursively delete a directory created by this run."""
        self._fs.delete(self._path(path), True)

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique hidden path under ``parent`` and delete it on exit."""
        path = f"{parent}/_temporary-{uuid.uuid4().hex}"
        try:
            yield path
        finally:
            self.remove(path)

    def _visible(self, statuses) -> list[str]:
        """Return sorted non-hidden paths, fetched as one string to avoid slow JVM round trips."""
        jvm_paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        path_seq = getattr(
            self._jvm, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray(jvm_paths)
        paths = filter(None, path_seq.mkString("\0").split("\0"))
        return sorted(
            path for path in paths if not base_name(path).startswith(("_", "."))
        )
