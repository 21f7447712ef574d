"""Path operations for any file system Spark can read, using the Hadoop FileSystem API."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession

_GLOB_METACHARACTER = re.compile(r"[][{}*?\\]")


def _hadoop_class(spark: SparkSession, name: str):
    # Use the fully qualified name, since each step of an attribute chain searches the classpath.
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


class Location:
    """A file or directory, given as a local path or a URI such as `hdfs://` or `s3a://`."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self._path = _hadoop_class(spark, "Path")(str(path))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    def of_uri(cls, spark: SparkSession, uri: str) -> "Location":
        """Create a location from a percent-encoded URI, as returned by Spark's file listings."""
        return cls(spark, unquote(uri))

    def __str__(self) -> str:
        return self._path.toString()

    def as_pattern(self) -> str:
        """Escape glob metacharacters in the path, since Spark readers treat paths as globs."""
        return _GLOB_METACHARACTER.sub(r"\\\g<0>", str(self))

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def absolute_path(self) -> str:
        """The absolute path, without the URI scheme and host."""
        return self._system.makeQualified(self._path).toUri().getPath()

    @property
    def parent(self) -> "Location":
        return Location(
            self.spark, self._system.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the directory entries that match the glob pattern."""
        glob_path = _hadoop_class(self.spark, "Path")(f"{self.as_pattern()}/{pattern}")
        statuses = self._system.globStatus(glob_path) or []
        return sorted(status.getPath().getName() for status in statuses)

    def glob(self, pattern: str) -> list["Location"]:
        return [self / name for name in self.names(pattern)]

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return stream.readAllBytes().decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Move to `target` with a single rename. Fails if the target already exists."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    @contextmanager
    def staging(self) -> Iterator["Location"]:
        """Yield a hidden staging path and rename it to this path if the block succeeds."""
        staging_path = self.parent / f"_writing-{uuid.uuid4().hex}"
        yield staging_path
        staging_path.move_to(self)

    def copy_to(self, target: "Location") -> None:
        """Copy a small file or directory without overwriting existing files."""
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        copy = _hadoop_class(self.spark, "FileUtil").copy
        copy(
            self._system,
            self._path,
            target._system,
            target._path,
            False,
            False,
            hadoop_conf,
        )

    def remove(self) -> None:
        """Delete recursively. Use only on paths that the caller created during this run."""
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete when the application exits. The same restriction as for `remove` applies."""
        self._system.deleteOnExit(self._path)
