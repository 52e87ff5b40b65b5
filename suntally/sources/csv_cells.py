"""Parse delimited text with no header or fixed column count into cells indexed by row and column.

Spark's CSV reader requires a schema, skips blank lines and repairs malformed quotes, all of which would shift cell
positions. Instead, a quote-aware regex splits each file into records, which are repartitioned in chunks and then split
into cells by a second regex.

A cell that starts with a double quote extends to its closing quote. Delimiters and line breaks inside it are literal,
and a doubled quote is an escaped quote. Any other quote is literal. Rows end with LF or CRLF.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from suntally.findings import (
    PersistFn,
    ParseResult,
    lazily,
    build_rejection,
    split_valid_and_rejected,
)
from suntally.session import repartition_by_keys
from suntally.sources.inbox import (
    explode_with_position,
    with_parsed_columns,
    drop_content,
)

RECORDS_PER_CHUNK = 4096
NUMBER_PATTERN = r"^-?[0-9]+(?:\.[0-9]+)?\z"
QUOTE = '"'


def is_csv() -> Column:
    return F.col("file_name").rlike(r"(?i)\.csv\z")


def ingest_csv_cells(
    files: DataFrame, delimiter: str, keep: PersistFn = lazily
) -> ParseResult:
    """Return non-empty CSV cells by ``row_no`` and ``col_no``, as text and, where numeric, as a number."""
    records = _split_records(
        files.select("file_id", "file_name", "body"), delimiter, keep
    )
    cells = explode_with_position(
        records.rows, _extract_raw_cells(delimiter), "col_no", "raw"
    ).where(~F.col("raw").isin("", 2 * QUOTE))
    text = F.col("text_value")
    number = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double")).alias(
        "number_value"
    )
    rows = cells.withColumn("text_value", _unquote_cell(F.col("raw"))).select(
        "file_id", "row_no", "col_no", text, number
    )
    return ParseResult(rows, records.findings)


def parse_csv_rows(
    files: DataFrame, delimiter: str, keep: PersistFn = lazily
) -> ParseResult:
    """Replace each CSV file's content with one row of ``cells`` per ``row_no``. Empty cells are null."""
    records = _split_records(files, delimiter, keep)
    cells = F.transform(
        _extract_raw_cells(delimiter),
        lambda raw: F.when(~raw.isin("", 2 * QUOTE), _unquote_cell(raw)),
    )
    return ParseResult(
        records.rows.withColumn("cells", cells).drop("record"), records.findings
    )


def _split_records(files: DataFrame, delimiter: str, keep: PersistFn) -> ParseResult:
    """Split files into records. Matches must be contiguous, so leftover text means bad quoting and rejects the file."""
    cell_pattern = _cell_pattern(delimiter)
    separator = _escape_delimiter(delimiter)
    record_pattern = (
        rf"\G(?!\z){cell_pattern}(?:{separator}{cell_pattern})*+(?:\r?\n|\z)"
    )
    text = F.regexp_replace(F.make_valid_utf8("body"), "\\A\N{BYTE ORDER MARK}", "")
    csv_files = with_parsed_columns(
        files.where(is_csv() & F.isnotnull("body")), text=text
    )
    csv_files = with_parsed_columns(
        csv_files, records=F.regexp_extract_all("text", F.lit(record_pattern), 0)
    )
    is_malformed = F.octet_length(F.array_join("records", "")) < F.octet_length("text")
    csv_files = with_parsed_columns(
        csv_files,
        rejection=build_rejection(
            F.when(is_malformed, "quoted cell not closed properly"), "file_name"
        ),
    )
    records = explode_with_position(
        csv_files, "records", "row_no", "record", unless=F.isnotnull("rejection")
    )
    columns = [*drop_content(files).columns, "row_no", "record"]
    repartitioned = repartition_by_keys(
        records.select(*columns, "rejection"),
        "file_id",
        F.floor(F.col("row_no") / RECORDS_PER_CHUNK),
    )
    return split_valid_and_rejected(repartitioned, F.col("rejection"), columns, keep)


def _extract_raw_cells(delimiter: str) -> Column:
    """Split a record into raw cells. A delimiter is prepended so that every cell, even an empty one, matches."""
    pattern = rf"\G{_escape_delimiter(delimiter)}({_cell_pattern(delimiter)})"
    return F.regexp_extract_all(F.concat(F.lit(delimiter), "record"), F.lit(pattern), 1)


def _cell_pattern(delimiter: str) -> str:
    """Build the regex for one cell. It never backtracks, so matching takes linear time and constant stack space."""
    return rf'(?>"(?:[^"]++|"")*+"|(?!")(?:[^{_escape_delimiter(delimiter)}\r\n]++|\r(?!\n))*+)'


def _escape_delimiter(delimiter: str) -> str:
    if len(delimiter) != 1 or delimiter in '"\r\n':
        raise ValueError(
            "The delimiter must be one character other than a quote or a line end"
        )
    return rf"\x{{{ord(delimiter):X}}}"


def _unquote_cell(raw: Column) -> Column:
    unquoted = F.replace(
        F.substring(raw, 2, F.length(raw) - 2), F.lit(2 * QUOTE), F.lit(QUOTE)
    )
    return F.when(raw.startswith(QUOTE), unquoted).otherwise(raw)
