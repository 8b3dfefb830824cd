"""Sources and sinks shared by all streaming jobs."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reviewlens.errors import InvalidInputError
from reviewlens.session import SHUFFLE_PARTITIONS, get_shuffle_partitions, with_defaults
from reviewlens.sources.keyed_table import KeyedTable
from reviewlens.sources.storage import Folder
from reviewlens.sources.tables import Table
from reviewlens.sources.versions import VersionedOutput, read_version_note

MIN_BATCHES = 3
MAX_FILES_PER_CORE = 4

# State never expires, so store it on executor disk with RocksDB and use changelog checkpointing.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(table: Table, data_dir: str, job_folder: Folder) -> DataFrame:
    """Read the table as a stream using its declared schema.

    A folder is streamed in place. A single-file table would produce only one micro-batch, so its rows are staged,
    unchanged, as multiple files in the job's ``inbox``. If the file is replaced, only its new rows are staged.
    """
    location = table.locate(job_folder.spark, data_dir)
    if location.is_file():
        location = _stage_file_rows(location, table, job_folder / "inbox" / table.name)
    num_files, _ = location.files_and_bytes()
    files_per_batch = min(
        max(num_files // MIN_BATCHES, 1),
        MAX_FILES_PER_CORE * job_folder.spark.sparkContext.defaultParallelism,
    )
    reader = job_folder.spark.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(location.path)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep the first record for each key, however late its duplicates arrive. Only the keys are stored in state."""
    return stream_df.dropDuplicates([key])


def foreach_batch_writer(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    job_folder: Folder,
    name: str,
) -> DataStreamWriter:
    """Pass each micro-batch of new or updated rows to ``process_batch``, which must be idempotent."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
    return _with_checkpoint(writer, job_folder, name)


def publish_batches(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, Folder], None],
    job_folder: Folder,
    name: str,
) -> DataStreamWriter:
    """Publish each micro-batch as a new version of ``name`` via ``write_batch``, skipping replays after a restart."""
    versions = VersionedOutput(job_folder / name)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        note = f"batch {batch_id}"
        if read_version_note(versions.current()) != note:
            with versions.publish(note) as version_folder:
                write_batch(batch_df, version_folder)
        else:
            # Stateful operators commit their state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    return _with_checkpoint(
        stream_df.writeStream.foreachBatch(publish_batch), job_folder, name
    )


def append_to_parquet(
    stream_df: DataFrame,
    job_folder: Folder,
    name: str,
    partition_by: Sequence[str] = (),
) -> DataStreamWriter:
    """Append to the Parquet table ``name``. Spark's file sink commits each batch exactly once."""
    writer = (
        stream_df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", (job_folder / name).path)
    )
    return _with_checkpoint(writer, job_folder, name)


def upsert_aggregate(
    stream_df: DataFrame,
    keys: Sequence[str],
    job_folder: Folder,
    name: str,
    *other_writers: DataStreamWriter,
) -> DataFrame:
    """Upsert a streaming aggregate into the keyed table ``name`` and return the table's rows."""
    table = KeyedTable(job_folder / name, stream_df.schema, keys)
    run_available_now(
        job_folder.spark,
        foreach_batch_writer(stream_df, table.upsert, job_folder, name),
        *other_writers,
    )
    return table.read()


def run_available_now(spark: SparkSession, *writers: DataStreamWriter) -> None:
    """Run the queries concurrently until all available input has been processed."""
    with running(
        spark, *(writer.trigger(availableNow=True) for writer in writers)
    ) as queries:
        for query in queries:
            query.awaitTermination()


@contextmanager
def running(
    spark: SparkSession, *writers: DataStreamWriter
) -> Iterator[list[StreamingQuery]]:
    """Start the queries and stop them when the context exits, even on error."""
    with ExitStack() as stack:
        queries = []
        with with_defaults(
            spark,
            {
                **STATE_STORE_CONFIG,
                SHUFFLE_PARTITIONS: str(get_shuffle_partitions(spark)),
            },
        ):
            for writer in writers:
                queries.append(writer.start())
                stack.callback(queries[-1].stop)
        yield queries


def _stage_file_rows(source_file: Folder, table: Table, inbox: Folder) -> Folder:
    """Stage the file's rows that are not yet in the inbox. Safe to retry after an interruption at any point."""
    source_df = source_file.read_table(table.schema)
    staging_folder = inbox / "rows"
    file_stamp = source_file.stamp()
    if not (inbox / "seen" / file_stamp).exists():
        if staging_folder.exists():
            staged_df = staging_folder.read_table(table.schema)
            if not staged_df.exceptAll(source_df).isEmpty():
                raise InvalidInputError(
                    f"{source_file.path} has lost or changed rows that the stream has already taken"
                )
            source_df = source_df.exceptAll(staged_df)
        num_files = MIN_BATCHES * source_file.spark.sparkContext.defaultParallelism
        source_df.repartition(num_files).write.mode("append").parquet(
            staging_folder.path
        )
        (inbox / "seen").write_text(file_stamp, "")
    return staging_folder


def _with_checkpoint(
    writer: DataStreamWriter, job_folder: Folder, name: str
) -> DataStreamWriter:
    return writer.option("checkpointLocation", (job_folder / "checkpoints" / name).path)
