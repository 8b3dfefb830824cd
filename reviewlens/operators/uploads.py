"""Validate, parse and score uploaded CSV files, and export them with verdicts."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    format_string,
    get,
    lit,
    map_from_arrays,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    transform,
    when,
)

from reviewlens.functions import verdicts
from reviewlens.functions.arrays import bind
from reviewlens.functions.behavior import REVIEW_DEFAULTS, column_or_default
from reviewlens.functions.csv_text import (
    format_csv_record,
    parse_csv_records,
    parse_integer,
)
from reviewlens.models.classifiers import Suites
from reviewlens.operators.rejects import OK, get_rejected_rows
from reviewlens.operators.screening import screen, mark_missing_model
from reviewlens.operators.skew import repartition_evenly
from reviewlens.operators.summaries import verdict_aggregates
from reviewlens.sources.storage import Folder
from reviewlens.sources.tables import METADATA
from reviewlens.sources.task_files import replacing_file

REQUIRED_COLUMN = "review_text"
RECORD_KEY = ("upload_id", "record_no")

# Columns added to each exported file.
EXPORT_HEADINGS = ("verdict", "trust_score", "deceptive_probability_%")
MAX_STEM_LENGTH = 80


def parse_uploads(uploads: DataFrame, suites: Suites | None = None) -> DataFrame:
    """Parse each upload into ``header``, ``records`` and ``status``, without raising on malformed content.

    Only rejected files retain ``content``. With ``suites``, a file is also rejected if its selected model is missing.
    """
    status = (
        when(col("header").isNull(), "unreadable")
        .when(~array_contains("header", REQUIRED_COLUMN), "missing_column")
        .when(size("records") == 0, "empty")
        .otherwise(OK)
    )
    # Wrap the parser in a generator (explode) so each file is parsed once, regardless of downstream filters.
    return (
        uploads.withColumn("lines", explode(array(parse_csv_records(col("content")))))
        .withColumns(
            {
                "header": get("lines", 0),
                "records": F.slice("lines", 2, array_size("lines")),
            }
        )
        .withColumn(
            "status", status if suites is None else mark_missing_model(status, suites)
        )
        .withColumn("content", when(col("status") != OK, col("content")))
        .drop("lines")
    )


def explode_upload_records(parsed: DataFrame) -> DataFrame:
    """Explode ``ok`` uploads into one row per record, with ``record_no``, raw ``fields`` and typed review columns."""
    passthrough_cols = [
        name for name in parsed.columns if name not in ("content", "records", "status")
    ]

    def get_field(name: str) -> Column:
        return get("fields", array_position("header", name).cast("int") - 1)

    return (
        parsed.filter(col("status") == OK)
        .select(*passthrough_cols, posexplode("records").alias("record_no", "fields"))
        .withColumns(
            {
                "record_no": col("record_no") + 1,
                "review_text": get_field("review_text"),
                **{name: parse_integer(get_field(name)) for name in METADATA},
                "product_id": when(
                    get_field("product_id") != "", get_field("product_id")
                ),
            }
        )
        .withColumns({name: column_or_default(name) for name in REVIEW_DEFAULTS})
    )


def get_rejected_uploads(parsed: DataFrame) -> DataFrame:
    """Return uploads whose status is not ``ok``, with their original content and the status as ``reason``."""
    return get_rejected_rows(parsed.drop("header", "records"), OK)


def screen_uploads(parsed: DataFrame, suites: Suites) -> DataFrame:
    """Score all records, repartitioning first to avoid skew from very large files."""
    records = repartition_evenly(explode_upload_records(parsed), *RECORD_KEY)
    return screen(records, suites).withColumn(
        "deceptive_pct", verdicts.deceptive_pct(col("probability"))
    )


def summarise_uploads(screened: DataFrame) -> DataFrame:
    return (
        screened.groupBy("upload_id")
        .agg(*verdict_aggregates(count_type="int"))
        .drop("product_verdict")
    )


def export_files(screened: DataFrame, folder: Folder) -> DataFrame:
    """Write one CSV file per upload, including verdicts, and return ``upload_id``, ``file`` and ``records``.

    This manifest is also written to ``_index``. File names combine the upload ID and the original name. Existing
    columns named in ``EXPORT_HEADINGS`` are overwritten in place. Each task streams its records to the output.
    """
    header = col("header")
    padded_fields = concat(
        "fields", array_repeat(lit(""), size(header) - size("fields"))
    )
    missing_headings = array_except(lit(list(EXPORT_HEADINGS)), header)
    overrides = map_from_arrays(
        transform(
            lit(list(EXPORT_HEADINGS)), lambda name: array_position(header, name) - 1
        ),
        array(
            "verdict",
            col("trust_score").cast("string"),
            col("deceptive_pct").cast("string"),
        ),
    )
    output_fields = bind(
        overrides,
        lambda lookup: transform(
            padded_fields, lambda x, i: coalesce(lookup[i.cast("long")], x)
        ),
    )
    stem = regexp_replace(
        regexp_replace("file_name", r"(?i)\.csv\z", ""), r"[^\w-]+", "_"
    )
    lines = screened.withColumn("header", concat(header, missing_headings)).select(
        *RECORD_KEY,
        format_string(f"%d-%.{MAX_STEM_LENGTH}s.csv", "upload_id", stem).alias("file"),
        concat_ws(
            "\n",
            when(col("record_no") == 1, format_csv_record(header)),
            format_csv_record(output_fields),
            lit(""),
        ).alias("text"),
    )
    output_uri = folder.create().uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (upload_id, name), upload_rows in groupby(
            rows, itemgetter("upload_id", "file")
        ):
            with replacing_file(f"{output_uri}/{name}") as stream:
                for row in upload_rows:
                    stream.write(row["text"].encode())
            yield pa.record_batch(
                {
                    "upload_id": [upload_id],
                    "file": [name],
                    "records": [row["record_no"]],
                }
            )

    sorted_lines = repartition_evenly(lines, "upload_id").sortWithinPartitions(
        *RECORD_KEY
    )
    return (folder / "_index").write_table(
        sorted_lines.mapInArrow(
            write_partition, "upload_id long, file string, records long"
        )
    )


def read_exported_files(folder: Folder) -> DataFrame:
    """Read the output of ``export_files`` as one row of ``cells`` per record; ``record_no`` 0 is the header."""
    files = (
        folder.spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.csv")
        .load(folder.require().path)
    )
    return files.select(
        regexp_extract("path", r"/(-?\d+)-[^/]*\z", 1).cast("long").alias("upload_id"),
        posexplode(parse_csv_records(col("content").cast("string"))).alias(
            "record_no", "cells"
        ),
    )
