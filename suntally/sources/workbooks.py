"""Decode binary ``.xlsx`` workbooks into a table of cells.

Spark has no built-in function for reading zip archives, so this is the only place where Python runs on the executors.
It only extracts cells; DataFrame operations interpret them. Sheets are decompressed and parsed incrementally and
emitted in batches, so a task holds only the compressed file, its shared strings and one batch, regardless of cell count.
"""

import io
import posixpath
import re
import sys
import zipfile
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain, islice
from typing import IO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from suntally.findings import ParseResult, build_findings
from suntally.session import repartition_by_keys
from suntally.sources.inbox import drop_content

# Pickle this module by value so that the executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELLS_TYPE = pa.list_(
    pa.struct(
        {
            "sheet_no": pa.int32(),
            "sheet": pa.string(),
            "row_no": pa.int32(),
            "col_no": pa.int32(),
            "text_value": pa.string(),
            "number_value": pa.float64(),
            "is_date": pa.bool_(),
        }
    )
)
BATCH_SCHEMA = pa.schema(
    {"piece_no": pa.int32(), "last_row": pa.int32(), "cells": CELLS_TYPE}
)
CELLS_PER_BATCH = 20_000
CHUNK_BYTES = 2**16
MAX_ROWS = 10**7
CELL_ADDRESS_PATTERN = re.compile(r"^([A-Z]{1,3})(\d{1,7})$")

# IDs of the built-in number formats that display a date.
DATE_FORMAT_IDS = {"14", "15", "16", "17", "22"}
CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def decode_workbooks(
    files: DataFrame, cells_per_piece: int = CELLS_PER_BATCH
) -> DataFrame:
    """Decode files with ``xlsx`` content into one row per batch (``piece_no``) with a bounded list of non-empty ``cells``.

    ``last_row`` is the highest row number in the workbook. An invalid workbook produces only batch 0 with null cells,
    regardless of where the corruption occurs.
    """
    file_metadata = drop_content(files)
    schema = StructType([*file_metadata.schema, *from_arrow_schema(BATCH_SCHEMA)])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, content in enumerate(batch.column("xlsx")):
                metadata = batch.slice(index, 1).drop_columns("xlsx")
                for cell_batch in iter_workbook_batches(
                    content.as_py(), cells_per_piece
                ):
                    columns = (
                        pa.array([value], field.type)
                        for value, field in zip(cell_batch, BATCH_SCHEMA)
                    )
                    yield pa.record_batch(
                        [*metadata.columns, *columns], names=schema.names
                    )

    xlsx_files = files.where(F.isnotnull("xlsx")).select(*file_metadata.columns, "xlsx")
    return repartition_by_keys(xlsx_files, "file_id").mapInArrow(decode, schema)


def ingest_workbook_cells(workbooks: DataFrame) -> ParseResult:
    """Explode decoded workbooks into one row per cell, reporting unreadable workbooks as findings."""
    findings = build_findings(
        workbooks.where(F.col("cells").isNull()), "unreadable workbook", "file_name"
    )
    return ParseResult(
        workbooks.select("file_id", F.inline("cells")).drop("sheet_no", "is_date"),
        findings,
    )


def iter_workbook_batches(
    content: bytes, batch_size: int
) -> Iterator[tuple[int, int | None, list[tuple] | None]]:
    """Yield a workbook's cells in batches. The whole file is validated first, as emitted batches cannot be retracted."""
    try:
        cells = _iter_workbook_cells(content)
        first_cells = list(islice(cells, batch_size + 1))
        last_row = max(
            (row_no for _, _, row_no, *_ in chain(first_cells, cells)), default=0
        )
    except CORRUPT_WORKBOOK_ERRORS:
        yield 0, None, None
        return
    if len(first_cells) <= batch_size:
        yield 0, last_row, first_cells
        return
    cells = _iter_workbook_cells(content)
    for batch_no, batch in enumerate(iter(lambda: list(islice(cells, batch_size)), [])):
        yield batch_no, last_row, batch


class _SharedStrings:
    """The workbook's shared string table, stored in one buffer to use far less memory than separate string objects."""

    def __init__(self, strings: Iterator[str]):
        self.data = bytearray()
        self.ends = array("q", [0])
        for text in strings:
            self.data += text.encode()
            self.ends.append(len(self.data))

    def __getitem__(self, index: int) -> str:
        if index < 0:
            raise IndexError(index)
        return self.data[self.ends[index] : self.ends[index + 1]].decode()


def _iter_workbook_cells(content: bytes) -> Iterator[tuple]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:

        def open_part(target: str) -> IO[bytes]:
            return archive.open(
                posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")
            )

        def open_parts_by_type(rel_type: str) -> Iterator[IO[bytes]]:
            return (
                open_part(rel["Target"])
                for rel in relationships.values()
                if rel["Type"].endswith(f"/{rel_type}")
            )

        relationships = {
            rel.attrib["Id"]: rel.attrib
            for rel in _iter_xml_elements(
                open_part("_rels/workbook.xml.rels"), "Relationship"
            )
        }
        shared_strings = _SharedStrings(
            _extract_text(item)
            for part in open_parts_by_type("sharedStrings")
            for item in _iter_xml_elements(part, "si")
        )
        styles = (
            ElementTree.parse(part).getroot() for part in open_parts_by_type("styles")
        )
        date_styles = set(chain.from_iterable(map(_find_date_styles, styles)))
        for sheet_no, sheet in enumerate(
            list(
                _iter_xml_elements(open_part("workbook.xml"), "sheet", inside="sheets")
            ),
            1,
        ):
            attributes = {
                name.rpartition("}")[2]: value for name, value in sheet.attrib.items()
            }
            rows = _iter_xml_elements(
                open_part(relationships[attributes["id"]]["Target"]),
                "row",
                inside="sheetData",
            )
            for cell in _iter_sheet_cells(rows, shared_strings, date_styles):
                yield sheet_no, attributes["name"], *cell


def _iter_xml_elements(
    source: IO[bytes], tag: str, inside: str | None = None
) -> Iterator[ElementTree.Element]:
    """Parse XML incrementally, yielding the ``tag`` elements directly under the root or under its child ``inside``.

    After each chunk, all children except the last are complete, so they are yielded and removed from the tree.
    """
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with source:
        for chunk in chain(iter(lambda: source.read(CHUNK_BYTES), b""), [None]):
            if chunk is None:
                parser.close()
            else:
                parser.feed(chunk)
            for parent in document.findall(
                "*" if inside is None else f"*/{{*}}{inside}"
            ):
                complete_children = parent[: None if chunk is None else -1]
                del parent[: len(complete_children)]
                yield from (
                    child
                    for child in complete_children
                    if child.tag.rpartition("}")[2] == tag
                )


def _iter_sheet_cells(
    rows: Iterator[ElementTree.Element],
    shared_strings: _SharedStrings,
    date_styles: set[str],
) -> Iterator[tuple]:
    """Yield a sheet's non-empty cells. A row or cell without an address takes the position after the previous one."""
    row_no = 0
    for row in rows:
        row_no = int(row.get("r", row_no + 1))
        col_no = 0
        namespace = row.tag.removesuffix("row")
        if not 0 <= row_no < MAX_ROWS:
            raise ValueError(f"No sheet has a row {row_no}")
        for cell in row.findall(f"{namespace}c"):
            address = cell.get("r")
            cell_type = cell.get("t", "n")
            row_no, col_no = (
                (row_no, col_no + 1)
                if address is None
                else _parse_cell_address(address)
            )
            is_inline = cell_type == "inlineStr"
            value = (
                "".join(map(_extract_text, cell.findall(f"{namespace}is")))
                if is_inline
                else cell.findtext(f"{namespace}v")
            )
            if value and cell_type == "s":
                value = shared_strings[int(value)]
            if value and cell_type in ("n", "b"):
                yield row_no, col_no, None, float(value), cell.get("s") in date_styles
            elif value:
                yield row_no, col_no, value, None, False


def _find_date_styles(styles: ElementTree.Element) -> Iterator[str]:
    custom_formats = styles.iterfind("{*}numFmts/{*}numFmt")
    date_format_ids = DATE_FORMAT_IDS | {
        fmt.get("numFmtId")
        for fmt in custom_formats
        if "yy" in fmt.get("formatCode", "").lower()
    }
    return (
        str(index)
        for index, xf in enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        if xf.get("numFmtId") in date_format_ids
    )


def _parse_cell_address(address: str) -> tuple[int, int]:
    ((letters, digits),) = CELL_ADDRESS_PATTERN.findall(address)
    col_no = 0
    for letter in letters:
        col_no = 26 * col_no + ord(letter) - ord("A") + 1
    return int(digits), col_no


def _extract_text(item: ElementTree.Element) -> str:
    """Concatenate a string's plain and rich text runs, decoding escapes such as ``_x000D_``."""
    text = "".join(
        run.text or "" for run in (*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t"))
    )
    return re.sub(r"_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text)
