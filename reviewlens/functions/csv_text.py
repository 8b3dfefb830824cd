"""Parse and format CSV content stored in a string column.

Uploads have varying schemas and arrive as one value per file, so neither the CSV data source
nor ``from_csv`` (one record, fixed schema) applies. The patterns below use possessive quantifiers:
they never backtrack and run in time linear in the file size.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_size,
    concat,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    substr,
    transform,
    try_element_at,
    when,
)

from reviewlens.functions.arrays import bind

BYTE_ORDER_MARK = "\ufeff"
QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{QUOTED_CONTENT_PATTERN}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
NEXT_FIELD_PATTERN = rf"\G,({FIELD_PATTERN})"
NEXT_RECORD_PATTERN = rf"\G{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+(?:\r?\n|\z)"
INTEGER_PART_PATTERN = r"\A *(-?[0-9]{1,9})(?:\.[0-9]+)? *\z"


def parse_csv_records(content: Column) -> Column:
    """Parse CSV content into records, header first, each an array of unquoted fields.

    A leading byte-order mark and empty lines are skipped. The result is null if there is no header,
    a quote is never closed or a record has more fields than the header.
    """

    def validate_field_counts(records: Column) -> Column:
        max_field_count = array_max(transform(records, lambda record: size(record)))
        return when(max_field_count == array_size(get(records, 0)), records)

    def parse_lines(lines: Column) -> Column:
        # Matching stops at an unclosed quote; an empty match only occurs at the end of the file.
        reached_eof = try_element_at(lines, lit(-1)) == ""
        non_empty_lines = F.filter(lines, lambda line: ~line.isin("", "\n", "\r\n"))
        return when(
            reached_eof,
            bind(transform(non_empty_lines, _fields), validate_field_counts),
        )

    without_bom = when(
        content.startswith(BYTE_ORDER_MARK), substr(content, lit(2))
    ).otherwise(content)
    return bind(
        regexp_extract_all(without_bom, lit(NEXT_RECORD_PATTERN), 0), parse_lines
    )


def format_csv_record(fields: Column) -> Column:
    """Format an array of strings as a CSV record, quoting only the fields that need it."""

    def quote_if_needed(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.rlike(rf'[",\r\n{BYTE_ORDER_MARK}]'), quoted).otherwise(field)

    return array_join(transform(fields, quote_if_needed), ",", "")


def parse_integer(field: Column) -> Column:
    """Parse the integer part of a field such as ``4`` or ``4.5``. Return null for any other format."""
    return get(regexp_extract_all(field, lit(INTEGER_PART_PATTERN), 1), 0).cast("int")


def _fields(line: Column) -> Column:
    return transform(
        regexp_extract_all(concat(lit(","), line), lit(NEXT_FIELD_PATTERN), 1), _unquote
    )


def _unquote(field: Column) -> Column:
    unquoted = bind(
        regexp_extract(field, rf'\A"({QUOTED_CONTENT_PATTERN})', 1),
        lambda content: concat(
            replace(content, lit('""'), lit('"')), substr(field, length(content) + 3)
        ),
    )
    return when(field.startswith('"'), unquoted).otherwise(field)
