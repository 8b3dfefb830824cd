"""Tests for reading and writing WARC archives. All pages are synthetic, and some archives are deliberately corrupted."""

import hashlib
import io
from collections import Counter

import pytest
import zstandard

from reviewlens.errors import InvalidInputError, MissingInputError
from reviewlens.llm.jobs import archived_pages
from reviewlens.llm.jobs_sql import ARCHIVED_PAGES
from reviewlens.llm.tables import PAGES
from reviewlens.llm.warc import read_archives, write_archives
from reviewlens.llm.warc_records import ArchiveReader, format_record
from reviewlens.sources.small_tables import create_local_dataframe
from reviewlens.sources.storage import Folder
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support.tables import assert_same_rows, collect_rows, run_duckdb_query

FORGED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
# (page ID, URL, HTML, ID of the original page if a revisit record is expected)
EDGE_CASE_PAGES = [
    (9, "http://example.com/b", "é" * 50, -2),
    (-2, "http://example.com/a", "é" * 50, None),
    (-2, "http://example.com/a", "é" * 50, None),
    (None, None, "é" * 50, -2),
    (3, "", "x" * 99, None),
    (4, "http://example.com/ü x", "x" * 99, None),
    (5, f"http://example.com/{FORGED_WARC_HEADER}", FORGED_WARC_HEADER, None),
    (6, None, None, None),
    (7, None, "", None),
    (8, None, generate_text(1, 200_000), None),
]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "with space"
    pages_df = with_conflicting_columns(
        create_local_dataframe(
            spark, [page[:3] for page in EDGE_CASE_PAGES], PAGES.schema
        )
    )
    return path, write_archives(pages_df, Folder(spark, str(path))).collect()


def test_edge_case_pages_round_trip_as_responses_or_revisits(spark, archives):
    def build_expected_row(page_id, _, html, original_id):
        payload = (html or "").encode()
        record_fields = (
            ("response", None, payload)
            if original_id is None
            else ("revisit", original_id, None)
        )
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *record_fields,
        )

    rows = collect_rows(read_archives(Folder(spark, str(archives[0]))))
    assert {row.pop("url") for row in rows} >= {
        "about:blank",
        "http://example.com/%C3%BC%20x",
    }
    assert Counter(tuple(row.values()) for row in rows) == Counter(
        build_expected_row(*page) for page in EDGE_CASE_PAGES
    )


def test_each_record_decompresses_independently_with_embedded_dictionary(archives):
    path, index = archives
    headers = []
    for entry in index:
        data = (path / entry.archive).read_bytes()
        assert data[:4] == b"\x5d\x2a\x4d\x18"
        compressed_dictionary = data[8 : 8 + int.from_bytes(data[4:8], "little")]
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(compressed_dictionary)
        )
        frame = data[entry.offset : entry.offset + entry.length]
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert record.startswith(
            f"WARC/1.1\r\nWARC-Type: {entry.record_type}\r\n".encode()
        )
        assert len(frame) < len(zstandard.compress(record)) or len(record) > 100_000
        headers.append(next(ArchiveReader(io.BytesIO(data)).records(entry.offset))[0])
    (original_record_id,) = {
        fields["warc-record-id"] for fields in headers if fields.get("page-id") == "-2"
    }
    assert [
        fields["warc-refers-to"]
        for fields in headers
        if fields["warc-type"] == "revisit"
    ] == [original_record_id] * 2


def test_reader_rejects_corrupted_archives(archives):
    path, index = archives
    data = (path / index[0].archive).read_bytes()
    for corrupted in (
        data[:-2],
        data[:-1] + bytes([data[-1] ^ 1]),
        zstandard.compress(format_record({}, b"abc")[:-5]),
    ):
        with pytest.raises((InvalidInputError, zstandard.ZstdError)):
            list(ArchiveReader(io.BytesIO(corrupted)).records())


def test_accepts_empty_input_and_rejects_existing_or_incomplete_output(
    spark, tmp_path, out
):
    pages_df = create_local_dataframe(spark, [], PAGES.schema)
    folder = Folder(spark, str(out))
    assert (
        write_archives(pages_df, folder).collect()
        == read_archives(folder).collect()
        == []
    )
    with pytest.raises(InvalidInputError):
        write_archives(pages_df, folder)
    with pytest.raises(MissingInputError):
        read_archives(Folder(spark, str(tmp_path)))


def test_archived_pages_match_reference_sql(spark, sample_dir):
    assert_same_rows(
        collect_rows(archived_pages(spark, sample_dir)),
        run_duckdb_query(sample_dir, ARCHIVED_PAGES),
    )
