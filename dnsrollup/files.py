"""File operations for any file system Spark supports: local, HDFS or object store."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopPath:
    """A path resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        paths = self._paths(self._fs.listStatus(self._path))
        return sorted(path.rpartition("/")[2] for path in paths)

    def files_at(self, depth: int) -> list[str]:
        """Return the relative paths of data files nested ``depth`` partition levels deep."""
        pattern = "/".join(["*=*"] * depth + ["part-*"])
        statuses = self._fs.globStatus(
            self._java("org.apache.hadoop.fs.Path")(self._path, pattern)
        )
        return [
            "/".join(path.split("/")[-depth - 1 :]) for path in self._paths(statuses)
        ]

    def touch(self) -> None:
        """Create an empty file and its parent directories if the file does not exist."""
        self._fs.createNewFile(self._path)

    def create_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def remove_if_empty(self) -> None:
        """Delete a newly written output directory if it is empty."""
        if not self.names():
            self._fs.delete(self._path, False)

    def create_temporary(self) -> None:
        """Create a directory that is deleted on application exit. It must not already exist."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove_temporary(self) -> None:
        """Immediately delete a directory created by ``create_temporary``. No-op for other paths."""
        if self._fs.cancelDeleteOnExit(self._path):
            self._fs.delete(self._path, True)

    def _paths(self, statuses) -> list[str]:
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Join the paths in the JVM to avoid one Py4J call per array element.
        joined = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        return [path for path in joined.split("\n") if path]

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)


def get_or_create_marker(spark: SparkSession, folder: str, value: str) -> str:
    """Return the first value recorded for ``folder``, stored as an empty marker file's name."""
    if not HadoopPath(spark, folder).names():
        HadoopPath(spark, f"{folder}/{value}").touch()
    return HadoopPath(spark, folder).names()[0]
