"""File utilities for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path on HDFS, an object store or a local disk, resolved with Spark's Hadoop config."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._system.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def holds(self, pattern: str) -> bool:
        """Return whether this directory contains an entry matching a glob pattern."""
        return bool(self._system.globStatus(self._path.suffix(f"/{pattern}")))

    def entries(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each entry matching a glob, keyed by relative path."""
        depth = pattern.count("/") + 1
        statuses = self._system.globStatus(self._path.suffix(f"/{pattern}")) or []
        return {
            "/".join(x.getPath().toString().split("/")[-depth:]): x.getLen()
            for x in statuses
        }

    def move_files(self, pattern: str, target: "SharedPath", prefix: str) -> None:
        """Move matching files to `target`, prepending `prefix` to their names."""
        target.make_folder()
        for name in self.entries(pattern):
            dest_path = target._path.suffix(f"/{prefix}{name}")
            # Object stores rename by copy and delete, so an earlier attempt may have left both.
            if not self._system.exists(dest_path):
                if not self._system.rename(self._path.suffix(f"/{name}"), dest_path):
                    raise OSError(f"could not move {name} from {self} to {target}")

    def holds_data(self) -> bool:
        """Return whether this directory contains an entry that Spark doesn't treat as hidden."""
        return self.holds("[^._]*")

    def is_stream_sink(self) -> bool:
        """Return whether this directory contains a streaming file sink's metadata log."""
        return self._system.exists(self._path.suffix("/_spark_metadata"))

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._system.getContentSummary(self._path).getLength()

    def overlaps(self, other: "SharedPath") -> bool:
        """Return whether the two paths are equal or one is nested under the other."""
        self_prefix, other_prefix = (
            f"{str(path).rstrip('/')}/" for path in (self, other)
        )
        return self_prefix.startswith(other_prefix) or other_prefix.startswith(
            self_prefix
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class ManagedFolder(SharedPath):
    """A new, uniquely named directory under `parent_dir`: the only kind the library deletes."""

    def __init__(self, spark: SparkSession, parent_dir: str, label: str):
        super().__init__(spark, f"{parent_dir.rstrip('/')}/{label}-{uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)
