"""Tests for importing external CSV files as the review corpus. All files are synthetic."""

import csv

import pytest

from reviewlens.errors import InvalidInputError, MissingInputError
from reviewlens.plans.corpus_sql import STRATIFIED_SPLIT
from reviewlens.sources.review_csv import import_review_files
from tests.support import odd_rows

FILE_COLUMNS = list(odd_rows.reviews()[0])[2:]


def write_reviews_csv(path, reviews, columns, encoding="utf-8"):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator="\n", quoting=csv.QUOTE_ALL).writerows(
            [columns, *([review.get(name) for name in columns] for review in reviews)]
        )


def test_crlf_files_preserve_line_breaks_in_review_text(spark, tmp_path):
    (tmp_path / "reviews.csv").write_bytes(
        b'review_text,label\r\n"two\r\nlines\nor three",1\r\nplain,0\r\n'
    )
    rows = (
        import_review_files(spark, {"retail": tmp_path / "reviews.csv"})
        .orderBy("review_id")
        .collect()
    )
    assert [(row.review_text, row.label) for row in rows] == [
        ("two\r\nlines\nor three", 1),
        ("plain", 0),
    ]


def test_missing_file_or_required_column_raises(spark, tmp_path):
    for path in (tmp_path, tmp_path / "absent.csv"):
        with pytest.raises(MissingInputError):
            import_review_files(spark, {"retail": path})
    write_reviews_csv(tmp_path / "a.csv", [], FILE_COLUMNS)
    write_reviews_csv(tmp_path / "b.csv", [], ["review_text"])
    with pytest.raises(
        InvalidInputError, match="b.csv lacks the required columns label"
    ):
        import_review_files(spark, {"retail": tmp_path})
