"""Write and read pages as dictionary-compressed WARC archives.

Each task streams its own file to or from shared storage, so at most one batch of pages is in memory at a time.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    length,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reviewlens.errors import InvalidInputError
from reviewlens.llm.batches import BYTES_PER_BATCH, split_batches
from reviewlens.llm.joins import salted_join
from reviewlens.llm.warc_records import (
    ArchiveReader,
    ArchiveWriter,
    format_record,
    train_dictionary,
)
from reviewlens.llm.words import null_to_empty
from reviewlens.sources.storage import Folder, scratch_folder
from reviewlens.sources.task_files import open_file, replacing_file

SUFFIX = ".warc.zst"
INDEX_DIR = "index"
SAMPLE_BYTES = 8192
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
URL_PUNCTUATION = punctuation.replace("<", "").replace(">", "")

INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveSettings:
    """Compression and deduplication settings for WARC archives.

    The dictionary is trained on at most ``sample_records`` records, using only the head and tail of long payloads.
    Payloads smaller than ``min_revisit_bytes`` are not deduplicated, since a revisit record would be larger.
    """

    dictionary_bytes: int = 112_640
    sample_records: int = 1024
    level: int = 3
    min_revisit_bytes: int = 100


def write_archives(
    pages: DataFrame,
    folder: Folder,
    settings: ArchiveSettings = ArchiveSettings(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new folder, and return the record index.

    The index has ``page_id``, ``record_type``, ``archive``, ``offset`` and ``length``. It is committed last, and
    ``read_archives`` rejects the folder until then. A retried task replaces its file with an identical one.

    Among pages with the same payload, the smallest id gets a ``response`` record and the rest get ``revisit`` records.
    Duplicate rows each get a record of the same type. A row with a null id refers to a page with an id, if possible.
    Payloads are never truncated, and null is stored as empty. URLs are percent-encoded as needed for headers and
    default to ``about:blank``. Extra columns are ignored; empty input produces an empty index and no archives.
    """
    if folder.exists():
        raise InvalidInputError(f"{folder.path} already exists")
    payload = null_to_empty(col("html")).cast("binary")
    pages = pages.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    dictionary = _train_page_dictionary(pages, settings, date)
    output_uri = folder.create().uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = split_batches(batches, "payload")
        if (first_chunk := next(chunks, None)) is None:
            return
        name = f"part-{TaskContext.get().partitionId():06d}{SUFFIX}"
        with replacing_file(f"{output_uri}/{name}") as stream:
            writer = ArchiveWriter(stream, dictionary, settings.level)
            writer.append(_build_warcinfo_record(name, date))
            for chunk in chain([first_chunk], chunks):
                index_rows = [
                    (
                        page["page_id"],
                        _record_type(page),
                        name,
                        *writer.append(_build_page_record(page, date)),
                    )
                    for page in chunk.to_pylist()
                ]
                yield _to_record_batch(index_rows, INDEX_SCHEMA)

    with scratch_folder(pages.sparkSession) as scratch:
        can_be_original = col("page_id").isNotNull() & (
            length("payload") >= settings.min_revisit_bytes
        )
        original = F.min(when(can_be_original, struct("page_id", "url")))
        digest_groups = pages.groupBy("digest").agg(
            original.alias("original"), count("*").alias("size")
        )
        originals = scratch.write_table(digest_groups.where("size > 1"))
        joined = salted_join(pages, originals, ["digest"], ["page_id"], "left")
        joined = joined.sortWithinPartitions("page_id", "digest", "url")
        return (folder / INDEX_DIR).write_table(
            joined.mapInArrow(write_partition, from_arrow_schema(INDEX_SCHEMA))
        )


def read_archives(folder: Folder, with_payloads: bool = True) -> DataFrame:
    """Read a folder's archives into one row per page record, with the columns of ``RECORD_SCHEMA``.

    Size and digest describe the full payload. For responses they are computed from the bytes read, and a corrupt
    or truncated record fails the job. Revisits have a null ``payload``, and ``refers_to`` is the original page's id.
    """
    (folder / INDEX_DIR / "_SUCCESS").require()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with open_file(path) as stream:
                rows, batch_bytes = [], 0
                for fields, block in ArchiveReader(stream).records():
                    if fields["warc-type"] in ("response", "revisit"):
                        rows.append(_parse_page_record(fields, block, with_payloads))
                    if (batch_bytes := batch_bytes + len(block)) >= BYTES_PER_BATCH:
                        yield _to_record_batch(rows, RECORD_SCHEMA)
                        rows, batch_bytes = [], 0
                yield _to_record_batch(rows, RECORD_SCHEMA)

    files = (
        folder.spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder.path)
    )
    records = files.select("path").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )
    return records if with_payloads else records.drop("payload")


def _train_page_dictionary(
    pages: DataFrame, settings: ArchiveSettings, date: str
) -> bytes:
    """Train a compression dictionary on a uniform sample of pages.

    Long payloads are truncated to their head and tail, where most shared boilerplate is.
    """
    is_sampled = (
        pmod(xxhash64("page_id", "url"), lit(max(1, pages.count())))
        < settings.sample_records
    )
    half = SAMPLE_BYTES // 2
    head_and_tail = concat(
        substring("payload", 1, half), substring("payload", -half, half)
    )
    truncated = when(length("payload") > SAMPLE_BYTES, head_and_tail).otherwise(
        col("payload")
    )
    sample = pages.where(is_sampled).withColumns(
        {"payload": truncated, "url": substring("url", 1, half)}
    )
    sample = (
        sample.orderBy("digest", "page_id").limit(settings.sample_records).toArrow()
    )
    records = [
        _build_warcinfo_record(SUFFIX, date),
        *(_build_page_record(page, date) for page in sample.to_pylist()),
    ]
    return train_dictionary(records, settings.dictionary_bytes, settings.level)


def _to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=URL_PUNCTUATION)


def _record_type(page: dict) -> str:
    return (
        "revisit"
        if page.get("original") and page["original"]["page_id"] != page["page_id"]
        else "response"
    )


def _build_warcinfo_record(file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return format_record(
        fields, b"software: reviewlens\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict, date: str) -> bytes:
    fields = {
        "WARC-Type": _record_type(page),
        "WARC-Record-ID": _record_id(
            page["page_id"], page["url"], page["digest"], date
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = HTTP_HEAD % len(page["payload"])
    if fields["WARC-Type"] == "response":
        return format_record(fields, http_headers + page["payload"])
    original = page["original"]
    revisit_fields = {
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], page["digest"], date
        ),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return format_record(fields | revisit_fields, http_headers)


def _parse_page_record(
    fields: dict[str, str], block: bytes, with_payload: bool
) -> tuple:
    http_headers, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    if fields["warc-type"] == "revisit":
        size = int(http_headers.lower().partition(b"content-length:")[2].split()[0])
        payload = None
    elif hashlib.sha256(payload).hexdigest() == digest:
        size = len(payload)
    else:
        raise InvalidInputError(
            f"the payload of {fields['warc-record-id']} does not match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    )
    payload = payload if with_payload else None
    return (
        page_id,
        size,
        digest,
        fields["warc-type"],
        refers_to,
        fields["warc-target-uri"],
        payload,
    )
