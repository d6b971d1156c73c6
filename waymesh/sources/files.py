"""File system utilities built on the Spark session's Hadoop FileSystem client."""

from functools import cached_property
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


class FileInfo(NamedTuple):
    path: str
    size: int

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


class Files:
    """File operations that DataFrame readers and writers do not provide."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path_type = self._hadoop("fs.Path")

    def _hadoop(self, class_name: str):
        return getattr(self._jvm, f"org.apache.hadoop.{class_name}")

    @cached_property
    def _parquet_types(self) -> list:
        class_names = "util.HadoopInputFile", "ParquetFileReader"
        return [
            getattr(self._jvm, f"org.apache.parquet.hadoop.{name}")
            for name in class_names
        ]

    def _resolve(self, path: str):
        hadoop_path = self._path_type(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def _array(self, element_type, values: list):
        array = self._gateway.new_array(element_type, len(values))
        for index, value in enumerate(values):
            array[index] = value
        return array

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def children(self, folder: str) -> list[FileInfo]:
        """List a folder's files and subfolders, sorted by name. Return an empty list if it does not exist."""
        fs, hadoop_path = self._resolve(folder)
        statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        return sorted(
            FileInfo(status.getPath().toString(), status.getLen())
            for status in statuses
        )

    def parquet_rows(self, path: str) -> int:
        """Read the row count from a Parquet file's footer."""
        input_file_class, reader_class = self._parquet_types
        reader = reader_class.open(
            input_file_class.fromPath(self._path_type(path), self._conf)
        )
        try:
            return reader.getRecordCount()
        finally:
            reader.close()

    def make_folder(self, folder: str) -> None:
        fs, hadoop_path = self._resolve(folder)
        fs.mkdirs(hadoop_path)

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        fs, hadoop_path = self._resolve(path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. `target` must not already exist."""
        fs, hadoop_path = self._resolve(source)
        if not fs.rename(hadoop_path, self._path_type(target)):
            raise OSError(f"cannot move {source} to {target}")

    def publish(self, source: str, target: str) -> None:
        """Replace `target` by renaming a fully written file, so that readers never see a partial file."""
        fs, hadoop_path = self._resolve(target)
        if fs.isDirectory(hadoop_path):
            raise IsADirectoryError(target)
        options = self._hadoop("fs.Options$Rename")
        context = self._hadoop("fs.FileContext").getFileContext(fs.getUri(), self._conf)
        context.rename(
            self._path_type(source),
            hadoop_path,
            self._array(options, [options.OVERWRITE]),
        )

    def can_splice(self, path: str) -> bool:
        """Return whether the file system can concatenate files without copying data, as HDFS does."""
        fs, hadoop_path = self._resolve(path)
        return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")

    def splice(self, target: str, sources: list[str]) -> None:
        fs, hadoop_path = self._resolve(target)
        fs.concat(
            hadoop_path,
            self._array(
                self._path_type, [self._path_type(source) for source in sources]
            ),
        )

    def stream_together(self, sources: list[str], target: str) -> None:
        """Concatenate files into a new file by streaming them through a fixed-size buffer."""
        fs, hadoop_path = self._resolve(target)
        copy_bytes = self._hadoop("io.IOUtils").copyBytes
        output_stream = fs.create(hadoop_path, False)
        try:
            for source in sources:
                input_stream = fs.open(self._path_type(source))
                try:
                    copy_bytes(input_stream, output_stream, _COPY_BUFFER_BYTES)
                finally:
                    input_stream.close()
        finally:
            output_stream.close()


class WorkFolder(Files):
    """A uniquely named temporary folder. This is the only kind of path that the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark)
        self.path = self.qualified(f"{parent.rstrip('/')}/{label}-{uuid4().hex}")

    def remove(self) -> None:
        fs, hadoop_path = self._resolve(self.path)
        fs.delete(hadoop_path, True)

    def __enter__(self) -> "WorkFolder":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()
