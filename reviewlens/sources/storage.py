"""Folder operations on any Hadoop-compatible file system, and shared storage for intermediate results."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewlens.errors import MissingInputError
from reviewlens.sources.small_tables import create_local_dataframe

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
WAREHOUSE_DIR_KEY = "spark.sql.warehouse.dir"
CLAIM_MARKER = "_CLAIM"
DATASET_PREFIX = "dataset="

# Standard CSV that preserves whitespace, backslashes, NUL and quoted line breaks exactly.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Multiline CSV files are not splittable, so cap their size.
MAX_RECORDS_PER_CSV_FILE = 500_000


@dataclass(frozen=True)
class Folder:
    """A write-once storage location. Writing to a path that already contains data raises an error."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location in every process."""
        file_system, path = self._locate()
        return file_system.makeQualified(path).toString()

    def for_dataset(self, dataset: str) -> "Folder":
        return self / (DATASET_PREFIX + quote(dataset, safe=""))

    def datasets(self) -> list[str]:
        """List the datasets that have a partition folder under this path."""
        return [
            unquote(child.name.removeprefix(DATASET_PREFIX))
            for child in self.children(DATASET_PREFIX)
        ]

    def exists(self) -> bool:
        file_system, path = self._locate()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._locate()
        return file_system.getFileStatus(path).isFile()

    def create(self) -> "Folder":
        file_system, path = self._locate()
        file_system.mkdirs(path)
        return self

    def claim(self, files: Mapping[str, str] | None = None) -> bool:
        """Atomically create the folder with the given text files. Return True for only one concurrent writer.

        A rename never replaces a non-empty folder, so failed claims leave hidden staging folders inside or beside it.
        """
        staging_folder = (
            Folder(self.spark, self.uri().rpartition("/")[0])
            / f".draft-{uuid.uuid4().hex}"
        )
        for name, text in {CLAIM_MARKER: staging_folder.name, **(files or {})}.items():
            staging_folder.write_text(name, text)
        file_system, path = self._locate()
        file_system.rename(staging_folder._locate()[1], path)
        return self.read_text(CLAIM_MARKER) == staging_folder.name

    def require(self) -> "Folder":
        if not self.exists():
            raise MissingInputError(f"{self.path} does not exist")
        return self

    def children(self, prefix: str = "") -> list["Folder"]:
        """List the entries whose names start with ``prefix``, sorted by name."""
        file_system, path = self._locate()
        entries = file_system.listStatus(path) if file_system.exists(path) else []
        names = sorted(entry.getPath().getName() for entry in entries)
        return [self / name for name in names if name.startswith(prefix)]

    def files_and_bytes(self) -> tuple[int, int]:
        file_system, path = self._locate()
        summary = file_system.getContentSummary(path)
        return summary.getFileCount(), summary.getLength()

    def stamp(self) -> str:
        """Return a fingerprint of the file's modification time and size, for change detection."""
        file_system, path = self._locate()
        status = file_system.getFileStatus(path)
        return f"{status.getModificationTime()}-{status.getLen()}"

    def write_text(self, name: str, text: str) -> None:
        file_system, path = (self / name)._locate()
        stream = file_system.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        file_system, path = (self / name).require()._locate()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def head(self, max_bytes: int) -> bytes:
        """Read up to ``max_bytes`` bytes from the start of the file."""
        file_system, path = self.require()._locate()
        stream = file_system.open(path)
        try:
            return bytes(stream.readNBytes(max_bytes))
        finally:
            stream.close()

    def write_table(
        self, df: DataFrame, partition_by: Sequence[str] = (), **options: str
    ) -> DataFrame:
        """Write ``df`` as Parquet and read it back, so downstream steps don't recompute it."""
        df.write.options(**options).partitionBy(*partition_by).parquet(self.path)
        # Empty partition values are read back as null. Restoring them is safe because no partition column is nullable.
        return (
            self.read_table(df.schema)
            .fillna("", list(partition_by))
            .select(*df.columns)
        )

    def read_table(self, schema: StructType | str | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.require().path)

    def write_csv(self, df: DataFrame) -> None:
        df.write.options(maxRecordsPerFile=MAX_RECORDS_PER_CSV_FILE, **CSV_OPTIONS).csv(
            self.path
        )

    def write_report(self, summary_df: DataFrame, *order_by: Column | str) -> DataFrame:
        """Write a small summary (a few rows per dataset or model) as a single sorted CSV file."""
        summary_df = materialize(summary_df)
        self.write_csv(
            summary_df.coalesce(1).sortWithinPartitions(
                *(order_by or summary_df.columns)
            )
        )
        return summary_df

    def _locate(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def read_parquet_folders(
    spark: SparkSession, folders: Sequence[Folder], schema: StructType | str
) -> DataFrame:
    """Read zero or more Parquet folders recursively. Partition columns are not inferred from paths."""
    if not folders:
        return create_local_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(
        *(folder.path for folder in folders), recursiveFileLookup=True
    )


def get_shared_folder(spark: SparkSession) -> Folder:
    """The application's folder below ``spark.checkpoint.dir``, or else in the warehouse. It outlives any executor."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        sc.setCheckpointDir(
            configured_dir or f"{spark.conf.get(WAREHOUSE_DIR_KEY)}/_checkpoints"
        )
    return Folder(spark, sc.getCheckpointDir())


def resolve_job_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return the job's output folder: ``output_dir`` if given, otherwise a unique path in the shared folder."""
    return (
        Folder(spark, str(output_dir))
        if output_dir
        else get_shared_folder(spark) / f"job-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a unique temporary folder for intermediate tables and delete it on exit."""
    folder = get_shared_folder(spark) / f"scratch-{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        file_system, path = folder._locate()
        file_system.delete(path, True)
