"""Rate files delivered whole, as ``.xlsx`` workbooks or CSV documents, as long cells.

Spark has no spreadsheet source, so decoding is the one step that runs Python
on the executors: ``mapInPandas`` opens each file once and emits one finished
row per line and headed column. Sheets are parsed as a stream, so memory does
not grow with their length. The rows are written before anything reads them,
so no file is decoded again. Files are the unit of parallelism, and one that
cannot be read to its end is reported, not fatal.
"""

from __future__ import annotations

import csv
import io
import logging
import math
import re
import zipfile
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import groupby, islice
from operator import itemgetter
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.functions.dates import month_start
from wellspark.sources.sinks import written

log = logging.getLogger(__name__)

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")

CELL_SCHEMA = (
    "file_name string, product string, sheet_row int, month_text string, header string, number double, text string, "
    "opened boolean, error string"
)
NO_MONTH = "no Month column"
_ROWS = 5000

Cell = tuple[int, int, float | None, str | None]


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheet = book.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    raise ValueError("first sheet not found")


def _shared_texts(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    texts, item = [], f"{{{_NS['m']}}}si"
    with z.open("xl/sharedStrings.xml") as source:
        for _, node in ElementTree.iterparse(source):
            if node.tag == item:
                texts.append(_text_of(node))
                node.clear()
    return texts


def _cell_value(cell, shared: list[str]) -> tuple[float | None, str | None]:
    """(number, text) of a cell; both None if it is empty."""
    kind, value = cell.get("t", "n"), cell.find("m:v", _NS)
    if kind == "inlineStr":
        inline = cell.find("m:is", _NS)
        return None, _text_of(inline) if inline is not None else None
    if value is None or value.text is None:
        return None, None
    if kind == "s":
        return None, shared[int(value.text)]
    if kind in ("str", "e", "d"):  # formula texts, errors and ISO dates
        return None, value.text
    return float(value.text), None


def workbook_cells(content: bytes) -> Iterator[Cell]:
    """Yield (row, column, number, text) for every non-empty cell of the first sheet, row by row.

    A row or cell that does not state its position follows the one before it.
    """
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = _shared_texts(z)
    tag = {name: f"{{{_NS['m']}}}{name}" for name in ("sheetData", "row", "c")}
    rows, row, col = None, 0, 0
    with z.open(_first_sheet_path(z)) as source:
        for event, node in ElementTree.iterparse(source, events=("start", "end")):
            if event == "start":
                if node.tag == tag["sheetData"]:
                    rows = node
                elif node.tag == tag["row"]:
                    row, col = int(node.get("r", row + 1)), 0
            elif node.tag == tag["c"]:
                place = _CELL_REF.match(node.get("r", ""))
                col = _column_number(place.group(1)) if place else col + 1
                number, text = _cell_value(node, shared)
                if (number, text) != (None, None):
                    yield row, col, number, text
            elif node.tag == tag["row"]:
                rows.clear()


def csv_cells(content: bytes) -> Iterator[Cell]:
    """Yield (row, column, number, text) for every cell of a UTF-8 CSV document."""
    for row, fields in enumerate(csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""), strict=True), 1):
        for col, text in enumerate(fields, 1):
            yield row, col, None, text


def _month_text(number: float | None, text: str | None) -> str | None:
    """A Month cell as text; a serial number counts days after 1899-12-30."""
    if text is not None or number is None:
        return text
    try:
        return (date(1899, 12, 30) + timedelta(days=math.floor(number))).isoformat()
    except (OverflowError, ValueError):
        return str(number)


def _lines(cells: Iterable[Cell]) -> Iterator[tuple]:
    """(row, month text, header, number, text, True, error) per line and headed column.

    Row 1 holds the headers. Without a Month header every row says so, and a
    row of its own, without a header, does too.
    """
    empty = (None, None)
    areas, month = {}, None
    for row, group in groupby(cells, key=itemgetter(0)):
        line = {col: (number, text) for _, col, number, text in group}
        if row == 1:
            named = {col: str(number) if text is None else text for col, (number, text) in line.items()}
            month = next((col for col, header in named.items() if header.strip() == "Month"), None)
            areas = {col: header for col, header in named.items() if header and header.strip() != "Month"}
            continue
        for col, header in areas.items():
            yield (row, _month_text(*line.get(month, empty)), header, *line.get(col, empty), True, None if month else NO_MONTH)
    if month is None:
        yield (None, None, None, None, None, True, NO_MONTH)


def _decoder(reader_of: Callable[[str], Callable[[bytes], Iterable[Cell]]]):
    names = [field.split()[0] for field in CELL_SCHEMA.split(", ")]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, product, content in zip(batch["file_name"], batch["product"], batch["content"]):
                try:
                    lines = _lines(reader_of(name)(bytes(content)))
                    while part := list(islice(lines, _ROWS)):
                        yield pd.DataFrame([(name, product, *line) for line in part], columns=names)
                except Exception as exc:  # any unreadable upload is reported with its error
                    failed = (name, product, None, None, None, None, None, False, f"{type(exc).__name__}: {exc}")
                    yield pd.DataFrame([failed], columns=names)

    return decode


@dataclass
class DeliveredFiles:
    """Decoded rate files, written once. A row without a header states why its file is faulty."""

    decoded: DataFrame

    @property
    def readable(self) -> DataFrame:
        """Rows of the files that could be read to their end."""
        return self.decoded.join(self.unreadable.select("file_name"), "file_name", "left_anti").select(*self.decoded.columns)

    @property
    def cells(self) -> DataFrame:
        """file_name, product, sheet_row, month, header, value, text: one row per line and headed column."""
        return self.readable.where(F.col("header").isNotNull()).select(
            "file_name", "product", "sheet_row", month_start("month_text").alias("month"), "header",
            F.col("number").alias("value"), F.when(F.length("text") > 0, F.col("text")).alias("text"),
        )

    @property
    def unreadable(self) -> DataFrame:
        """file_name, product, error of files that cannot be opened."""
        return self.decoded.where("NOT opened").select("file_name", "product", "error")

    @property
    def faulty(self) -> DataFrame:
        """file_name, product, error of files that cannot be opened or have no Month column."""
        return self.decoded.where(F.col("header").isNull()).select("file_name", "product", "error")


def _scan(files: DataFrame, reader_of: Callable[[str], Callable[[bytes], Iterable[Cell]]], name: str) -> DeliveredFiles:
    content = files.select("file_name", "product", "content").repartition("file_name")
    return DeliveredFiles(written(content.mapInPandas(_decoder(reader_of), CELL_SCHEMA), name))


def scan_workbooks(workbooks: DataFrame) -> DeliveredFiles:
    """The first sheet of each workbook: row 1 holds the headers, later rows its lines."""
    return _scan(workbooks, lambda _: workbook_cells, "workbook-cells")


def scan_csv_documents(documents: DataFrame) -> DeliveredFiles:
    """CSV documents held in a ``content`` column, by the same layout rules as workbooks."""
    return _scan(documents, lambda _: csv_cells, "csv-cells")


def scan_rate_files(files: DataFrame) -> DeliveredFiles:
    """Files of both kinds: names ending in ``.csv``, in any case, are CSV documents, all others workbooks."""
    return _scan(files, lambda name: csv_cells if name.lower().endswith(".csv") else workbook_cells, "rate-file-cells")


def read_rate_folder(spark: SparkSession, folder: str, releases: DataFrame) -> DataFrame:
    """The files of a folder as file_name, product, published_at and content.

    ``releases`` gives each file_name its product and published_at; files it
    does not name are not read.
    """
    files = spark.read.format("binaryFile").load(folder).select(F.col("_metadata.file_name").alias("file_name"), "content")
    return releases.select("file_name", "product", "published_at").join(files, "file_name")


def unreadable_workbooks(workbooks: DataFrame) -> DataFrame:
    """Every workbook that cannot be opened: file_name, product, published_at and the error."""
    bad = scan_workbooks(workbooks).unreadable.select("file_name", "error")
    return workbooks.join(bad, "file_name").select("file_name", "product", "published_at", "error")


def report_unreadable(scan: DeliveredFiles) -> int:
    """Log how many workbooks could not be opened and return the number; ``scan.unreadable`` lists them."""
    bad = scan.unreadable.count()
    if bad:
        log.warning("%d rate workbooks cannot be opened", bad)
    return bad
