"""Workbooks and CSV documents give the same volumes, and their differences are found."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from xml.sax.saxutils import escape

import pytest

from wellspark.plans import deliveries
from wellspark.sources.workbooks import read_rate_folder, scan_csv_documents, scan_rate_files, scan_workbooks, unreadable_workbooks

SCHEMA = "file_name string, product string, published_at timestamp, content binary"
T0 = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
OIL = ["Month", " Texas Crude Oil (Thousand Barrels per Day)", "U.S. Crude Oil"]


def workbook(rows: list[list]) -> bytes:
    """A made-up workbook: texts as inline strings, numbers as numbers, None as no cell."""

    def cell(ref: str, value) -> str:
        if value is None:
            return ""
        if isinstance(value, str):
            return f'<c r="{ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return f'<c r="{ref}"><v>{value}</v></c>'

    lines = "".join(
        f'<row r="{r}">' + "".join(cell(f"{chr(65 + c)}{r}", v) for c, v in enumerate(row)) + "</row>" for r, row in enumerate(rows, 1)
    )
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{LINKS}"><sheets><sheet name="a" sheetId="1" r:id="r1"/></sheets></workbook>')
        package = "http://schemas.openxmlformats.org/package/2006/relationships"
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{package}"><Relationship Id="r1" Target="worksheets/s.xml"/></Relationships>')
        z.writestr("xl/worksheets/s.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{lines}</sheetData></worksheet>')
    return out.getvalue()


def files(spark, contents: dict[str, bytes]):
    rows = [(n, "natural_gas" if n.startswith("gas") else "crude_oil", T0, bytearray(c)) for n, c in contents.items()]
    return spark.createDataFrame(rows, SCHEMA)


def volumes(load) -> dict:
    return {(r.file_name.split(".")[0], r.sheet_row, r.period_month, r.state_name): r.volume for r in load.rows.collect()}


def test_workbook_and_csv_give_the_same_volumes(spark):
    # 45778 is 1 May 2025 as a spreadsheet serial number; W stands in an aggregate column, where it is harmless.
    books = files(spark, {"a.xlsx": workbook([OIL, [45778, 41, "W"], ["Apr 2025", None, 5], ["2025-03-01", " 2 ", None]])})
    texts = files(spark, {"a.csv": b'"U.S. Crude Oil"," Texas Crude Oil (Thousand Barrels per Day)",Month\r\nW,41,5/1/2025\r\n5,NA,April 2025\r\n, 2,Mar 2025\r\n'})
    got = volumes(deliveries.load_volumes(scan_workbooks(books)))
    month = lambda m: dt.date(2025, m, 1)
    assert got == {("a", 2, month(5), "Texas"): 41 * 31000.0, ("a", 3, month(4), "Texas"): None, ("a", 4, month(3), "Texas"): 62000.0}
    assert volumes(deliveries.load_volumes(scan_csv_documents(texts))) == got


def test_faulty_workbooks_give_no_rows_and_a_reason(spark):
    good = workbook([OIL, ["May 2025", 1, 1]])
    made = {
        "cut.xlsx": good[:100], "text.xlsx": workbook([OIL, ["May 2025", "W", 1], ["Apr 2025", 1, 1]]),
        "blank.xlsx": workbook([OIL, [None, 1, 1]]), "nomonth.xlsx": workbook([OIL[1:], [1, 1]]),
        "headers.xlsx": workbook([OIL[1:]]), "gas.xlsx": workbook([["Month", "Ohio Natural Gas"], ["May 2025", 2]]),
    }
    load = deliveries.load_volumes(scan_workbooks(files(spark, made)))
    assert volumes(load) == {("gas", 2, dt.date(2025, 5, 1), "Ohio"): 62000.0}
    reasons = {r.file_name: r.reason for r in load.failed_files.collect()}
    assert set(reasons) == set(made) - {"gas.xlsx"}
    assert reasons["text.xlsx"] == "bad_rate" and reasons["blank.xlsx"] == "bad_month"
    assert reasons["nomonth.xlsx"] == reasons["headers.xlsx"] == "no Month column"


def test_every_unreadable_workbook_is_listed(spark):
    broken = files(spark, {f"{i}.xlsx": b"not a workbook" for i in range(70)})
    assert unreadable_workbooks(broken).count() == 70


@pytest.fixture()
def compared(spark):
    def run(books: dict[str, bytes], texts: dict[str, bytes]) -> set:
        b, t = files(spark, books), files(spark, texts)
        out = deliveries.compare_deliveries(
            b, deliveries.load_volumes(scan_workbooks(b)), t, deliveries.load_volumes(scan_csv_documents(t))
        )
        return {(r.release_name, r.difference, r.period_month and r.period_month.month, r.workbook_volume, r.csv_volume) for r in out.collect()}

    return run


def test_differences_between_deliveries(compared):
    header = b"Month,Texas Crude Oil\n"
    book = workbook([["Month", "Texas Crude Oil"], ["May 2025", 1], ["Apr 2025", None], ["Mar 2025", 3]])
    got = compared(
        {n: book for n in ("same.xlsx", "other.xlsx", "twice.xlsx", "alone.xlsx")} | {"both.xlsx": b"broken"},
        {
            "same.csv": header + b"Mar 2025,3\nApr 2025,NA\nMay 2025,1\n",
            "other.csv": header + b"Feb 2025,1\nApr 2025,0\nMay 2025,2\n",
            "twice.csv": header + b"May 2025,1\nMay 2025,1\n",
            "both.csv": header + b"May 2025,W\n",
        },
    )
    assert got == {
        ("other", "csv_only", 2, None, 28000.0), ("other", "volume", 4, None, 0.0), ("other", "volume", 5, 31000.0, 62000.0),
        ("other", "workbook_only", 3, 93000.0, None), ("twice", "csv_failed", None, None, None), ("alone", "csv_failed", None, None, None),
        ("both", "csv_failed", None, None, None), ("both", "workbook_failed", None, None, None),
    }


def test_every_valid_workbook_is_read(spark):
    # Rows and cells without a position, and a date cell, as some programs write them.
    text = lambda t: f'<c t="inlineStr"><is><t>{t}</t></is></c>'
    rows = [text("Month") + text(OIL[1]), '<c t="d"><v>2025-05-01T00:00:00</v></c><c><v>41</v></c>', text("Apr 2025") + "<c/>"]
    rows += [text("Mar 2025") + f"<c><v>{i}</v></c>" for i in range(6000)]  # more lines than are decoded at once
    sheet = "".join(f"<row>{row}</row>" for row in rows)
    source, out = zipfile.ZipFile(io.BytesIO(workbook([]))), io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name in source.namelist():
            z.writestr(name, f'<worksheet xmlns="{MAIN}"><sheetData>{sheet}</sheetData></worksheet>' if name.endswith("s.xml") else source.read(name))
    got = volumes(deliveries.load_volumes(scan_workbooks(files(spark, {"a.xlsx": out.getvalue()}))))
    assert len(got) == 6002 and got["a", 2, dt.date(2025, 5, 1), "Texas"] == 41 * 31000.0 and got["a", 3, dt.date(2025, 4, 1), "Texas"] is None


def test_folder_of_both_kinds_of_file(spark, tmp_path):
    made = {
        "a.xlsx": workbook([OIL, ["May 2025", 1, None], ["Apr 2025", 2, None]]),
        "b.CSV": b'Month,Texas Crude Oil,Lake Shelf Tract Crude Oil\nMay 2025,,3\n',
        "c.csv": b"Month,Texas Crude Oil\nMay 2025,7\nMay 2025,7\n", "d.csv": b"Month,Texas Crude Oil\nMay 2025,W\n",
        "gas.xlsx": workbook([["Month", "Texas Natural Gas"], ["Jun 2025", 1]]),
    }
    for name, content in made.items():
        (tmp_path / name).write_bytes(content)
    releases = files(spark, made).drop("content")
    states = spark.createDataFrame([(44, "TX", "Texas")], "state_id long, state_code string, state_name string")
    fact, refused = deliveries.merge_files(deliveries.load_volumes(scan_rate_files(read_rate_folder(spark, str(tmp_path), releases))), releases, states)
    day = lambda m: dt.date(2025, m, 1)
    assert {tuple(r) for r in fact.collect()} == {(44, day(4), 60000.0, None), (44, day(5), None, None), (44, day(6), None, 30000.0)}
    assert {r.file_name for r in refused.collect()} == {"c.csv", "d.csv"}
