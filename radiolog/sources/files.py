"""File and directory operations on any file system that Spark is configured for."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or directory, addressed by a Hadoop path."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self._text = str(path)

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self._text.rstrip('/')}/{name}")

    def java_class(self, name: str) -> JavaObject:
        return getattr(self.spark._jvm, name)

    def java_array(self, class_name: str, items: list[JavaObject]) -> JavaObject:
        array = self.spark.sparkContext._gateway.new_array(
            self.java_class(class_name), len(items)
        )
        for index, item in enumerate(items):
            array[index] = item
        return array

    @cached_property
    def path(self) -> JavaObject:
        return self.java_class("org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def fs(self) -> JavaObject:
        return self.path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self._text.rstrip("/").rpartition("/")[2]

    @property
    def uri(self) -> str:
        return self.fs.makeQualified(self.path).toString()

    @property
    def parent(self) -> "Location":
        return Location(
            self.spark, self.fs.makeQualified(self.path).getParent().toString()
        )

    def exists(self) -> bool:
        return self.fs.exists(self.path)

    def is_folder(self) -> bool:
        return self.fs.getFileStatus(self.path).isDirectory()

    def size(self) -> int:
        if not self.exists():
            raise FileNotFoundError(f"there is no file at {self}")
        return self.fs.getFileStatus(self.path).getLen()

    def children(self, prefix: str) -> list["Location"]:
        """List the entries whose names start with `prefix`, sorted by name."""
        if not self.exists():
            return []
        paths = self.java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self.fs.listStatus(self.path)
        )
        names = (
            path.rpartition("/")[2] for path in _fetch_java_strings(self.spark, paths)
        )
        return [self / name for name in sorted(names) if name.startswith(prefix)]

    def modification_times(self) -> dict[str, float]:
        """Return each entry's modification time in epoch seconds, according to the file system's clock."""
        statuses = self.fs.listStatus(self.path)
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in statuses
        }

    def make_folder(self) -> None:
        self.fs.mkdirs(self.path)

    def touch(self) -> None:
        """Create an empty file, overwriting any existing one."""
        self.fs.create(self.path, True).close()

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory to `target`, which must not exist."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self.fs.rename(self.path, target.path):
            raise OSError(f"cannot move {self} to {target}")

    def move_over(self, target: "Location") -> None:
        """Replace `target` by renaming this file, so that readers never see a partial write."""
        if target.exists() and target.is_folder():
            raise IsADirectoryError(str(target))
        if self.fs.rename(self.path, target.path):
            return
        option_class = "org.apache.hadoop.fs.Options$Rename"
        overwrite = self.java_array(
            option_class, [self.java_class(option_class).OVERWRITE]
        )
        file_context_class = self.java_class("org.apache.hadoop.fs.FileContext")
        file_context_class.getFileContext(self.fs.getUri(), self.fs.getConf()).rename(
            self.path, target.path, overwrite
        )

    def read_bytes(self) -> bytes:
        """Read a small metadata file into memory."""
        with closing(self.fs.open(self.path)) as stream:
            return bytes(stream.readAllBytes())

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_bytes(self, content: bytes) -> None:
        """Create a small metadata file."""
        with closing(self.fs.create(self.path, False)) as stream:
            stream.write(content)

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    @contextmanager
    def staging(self) -> Iterator["Location"]:
        """Yield a new hidden subdirectory for uncommitted output.

        The directory and anything left in it are deleted on exit.
        """
        staging_dir = self / f".staging-{uuid.uuid4().hex}"
        staging_dir.make_folder()
        try:
            yield staging_dir
        finally:
            staging_dir.fs.delete(staging_dir.path, True)


def list_partition_values(df: DataFrame, column: str) -> list[str]:
    """Return the sorted values of a partition column, parsed from the input file paths of `df`."""
    paths = _fetch_java_strings(df.sparkSession, df._jdf.inputFiles())
    return sorted(
        {value for path in paths for value in re.findall(f"/{column}=([^/]+)/", path)}
    )


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the `path` of each input file of `df`, including empty files. The list stays in the JVM."""
    spark = df.sparkSession
    paths = _to_scala_seq(spark, df._jdf.inputFiles())
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    ).toDF("path")


def _fetch_java_strings(spark: SparkSession, array: JavaObject) -> list[str]:
    """Fetch the items of a Java array as strings in bulk, avoiding one Py4J call per item."""
    return list(filter(None, _to_scala_seq(spark, array).mkString("\0").split("\0")))


def _to_scala_seq(spark: SparkSession, array: JavaObject) -> JavaObject:
    return getattr(spark._jvm, "scala.runtime.ScalaRunTime").genericWrapArray(array)
