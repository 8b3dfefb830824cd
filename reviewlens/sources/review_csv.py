"""Read and write the review corpus as CSV, with one folder per dataset."""

import csv
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    replace,
    struct,
    url_decode,
)
from pyspark.sql.types import StructField

from reviewlens.errors import MissingInputError
from reviewlens.operators.ranking import with_running_totals
from reviewlens.session import run_concurrently
from reviewlens.sources.small_tables import (
    to_struct_type,
    broadcast_if_small,
    create_local_dataframe,
)
from reviewlens.sources.storage import CSV_OPTIONS, Folder, materialize
from reviewlens.sources.tables import REVIEWS

MAX_HEADER_BYTES = 16_384


class Header(NamedTuple):
    names: tuple[str, ...]
    ends_in_crlf: bool


def write_review_csv(
    reviews_df: DataFrame, folder: Folder, datasets: Sequence[str]
) -> None:
    write_tasks = [
        partial(
            folder.for_dataset(dataset).write_csv,
            reviews_df.filter(col("dataset") == dataset).drop("dataset"),
        )
        for dataset in datasets
    ]
    run_concurrently(folder.spark, write_tasks)


def read_review_csv(folder: Folder, datasets: Sequence[str]) -> DataFrame:
    """Read each dataset's folder with the reviews schema. Raise if a folder or required column is missing.

    Columns are matched by name. Unknown columns are ignored, and missing optional columns are null. Rows
    without a ``review_id`` get a unique negative id; write out the result to keep those ids stable.
    """
    dfs = run_concurrently(
        folder.spark, [partial(_read_dataset, folder, dataset) for dataset in datasets]
    )
    reviews_df = reduce(
        DataFrame.unionByName,
        dfs,
        create_local_dataframe(folder.spark, [], REVIEWS.schema),
    )
    return reviews_df.withColumn(
        "review_id", coalesce("review_id", -1 - monotonically_increasing_id())
    )


def import_review_files(spark: SparkSession, locations: Mapping[str, str]) -> DataFrame:
    """Read each dataset's CSV file or folder and assign new sequential review ids starting at 1.

    Ids are ordered by dataset, file name and row position, so they don't depend on how rows are split into files.
    Columns are resolved from each file's header. Raise if a file is missing or lacks ``review_text`` or ``label``.
    """
    dfs = [
        _read_files(files, header).withColumn("dataset", lit(dataset))
        for dataset, location in locations.items()
        for header, files in _group_files_by_header(
            Folder(spark, str(location))
        ).items()
    ]
    if not dfs:
        raise MissingInputError("no review files were named")
    # A multiline CSV file is read by a single task, so the generated ids are consecutive within each file.
    records_df = materialize(
        reduce(DataFrame.unionByName, dfs).withColumn(
            "place", monotonically_increasing_id()
        )
    )
    files = records_df.groupBy("dataset", "file").agg(
        F.min("place").alias("first_place"), count("*").alias("records")
    )
    files = with_running_totals(
        files.withColumn("corpus", lit(0)),
        ["corpus"],
        struct("dataset", "file"),
        ["records"],
    )
    id_offset = col("running_records") - col("records") - col("first_place") + 1
    offsets_df = broadcast_if_small(
        files.select("dataset", "file", id_offset.alias("shift"))
    )
    numbered_df = records_df.join(offsets_df, ["dataset", "file"]).withColumn(
        "review_id", col("place") + col("shift")
    )
    return numbered_df.select(*REVIEWS.columns)


def _read_dataset(folder: Folder, dataset: str) -> DataFrame:
    dfs = [
        _read_files(files, header)
        for header, files in _group_files_by_header(folder.for_dataset(dataset)).items()
    ]
    return (
        reduce(DataFrame.unionByName, dfs)
        .withColumn("dataset", lit(dataset))
        .drop("file")
    )


def _group_files_by_header(location: Folder) -> dict[Header, list[Folder]]:
    files = [location] if location.require().is_file() else location.children()
    files_by_header = defaultdict(list)
    for file in (file for file in files if not file.name.startswith(("_", "."))):
        line = (
            file.head(MAX_HEADER_BYTES)
            .decode("utf-8-sig", "replace")
            .partition("\n")[0]
        )
        header = Header(tuple(next(csv.reader([line]))), line.endswith("\r"))
        REVIEWS.check_columns([*header.names, "dataset", "review_id"], file.path)
        files_by_header[header].append(file)
    if not files_by_header:
        raise MissingInputError(f"{location.path} holds no files")
    return files_by_header


def _read_files(files: Sequence[Folder], header: Header) -> DataFrame:
    """Read the review columns plus each record's source ``file`` name. An invalid cast fails the job."""
    raw_names = [f"cell{index}" for index in range(len(header.names))]
    raw_columns = list(map(col, raw_names))
    if header.ends_in_crlf:
        # Strip the trailing CR manually: setting lineSep to CRLF would also convert it to LF inside quoted fields.
        raw_columns[-1] = nullif(regexp_replace(raw_columns[-1], r"\r\z", ""), lit(""))

    def resolve_column(field: StructField) -> Column:
        raw_column = (
            raw_columns[header.names.index(field.name)]
            if field.name in header.names
            else lit(None)
        )
        return raw_column.cast(field.dataType).alias(field.name)

    reader = files[0].spark.read.options(mode="FAILFAST", **CSV_OPTIONS)
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.path) for file in files]
    raw_df = reader.schema(", ".join(f"{name} string" for name in raw_names)).csv(
        escaped_paths
    )
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    return raw_df.select(
        *map(resolve_column, to_struct_type(REVIEWS.schema)), file_name.alias("file")
    )
