"""Dropped-file readers and the landing stream, on small files written by the tests.
All file contents are made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import shutil
import tracemalloc
import zipfile
from decimal import Decimal
from pathlib import Path

from cardwarden.sources import files as csv_files
from cardwarden.sources import workbook
from cardwarden.streaming import drops

HEADER = "id;when;sum;card;type;result;term\n"  # names differ on purpose: binding is by position


def write_csv(folder: Path, name: str, lines: list[str]) -> Path:
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / name
    path.write_text(HEADER + "".join(line + "\n" for line in lines), encoding="utf-8")
    return path


DAY1 = ["1;2024-03-01 10:00:00;1046,40;9000 1111 2222 3333;PAYMENT;SUCCESS;P00001",
        "1;2024-03-01 10:00:00;1046,40;9000 1111 2222 3333;PAYMENT;SUCCESS;P00001",
        "2;2024-03-01 11:00:00;;9000 1111 2222 3333;WITHDRAW;REJECT;",
        "3;2024-03-01 12:00:00;12.50;9000 1111 2222 3333;PAYMENT;SUCCESS;Ё0001 ",
        "4;2024-03-01 13:00:00;7;9000;PAYMENT;SUCCESS;P00002;surplus field"]
DAY2 = ["5;2024-03-02 09:00:00;500;9000 4444 5555 6666;DEPOSIT;SUCCESS;A00001",
        "6;2024-03-02 25:00:00;1,5;9000 4444 5555 6666;DEPOSIT;SUCCESS;A00001"]


def test_csv_binds_by_position_and_quarantines(spark, tmp_path):
    write_csv(tmp_path / "in", "transactions_20240301.csv", DAY1)
    write_csv(tmp_path / "in", "transactions_20240302.csv", DAY2)
    valid, bad = csv_files.parse_transaction_files(spark, str(tmp_path / "in"))
    rows = sorted((r["trans_id"], r["amt"], r["terminal"], r["file_name"]) for r in valid.collect())
    assert rows == [("1", Decimal("1046.40"), "P00001", "transactions_20240301.csv"),
                    ("1", Decimal("1046.40"), "P00001", "transactions_20240301.csv"),
                    ("2", None, None, "transactions_20240301.csv"),
                    ("5", Decimal("500.00"), "A00001", "transactions_20240302.csv")]
    reasons = sorted((r["trans_id"], r["reason"], r["file_name"]) for r in bad.collect())
    assert reasons == [("3", "amount is malformed", "transactions_20240301.csv"),
                       ("4", "malformed line", "transactions_20240301.csv"),
                       ("6", "transaction_date does not parse", "transactions_20240302.csv")]


def test_csv_result_does_not_depend_on_how_files_are_read(spark, tmp_path):
    write_csv(tmp_path / "in", "transactions_20240301.csv", DAY1)
    write_csv(tmp_path / "in", "transactions_20240302.csv", DAY2)
    together, _ = csv_files.parse_transaction_files(spark, str(tmp_path / "in"))
    one, _ = csv_files.parse_transaction_files(spark, str(tmp_path / "in/transactions_20240301.csv"))
    two, _ = csv_files.parse_transaction_files(spark, str(tmp_path / "in/transactions_20240302.csv"))
    assert sorted(together.collect()) == sorted(one.collect() + two.collect())


def _cell(ref, value, kind):
    if value is None:
        return ""
    if kind == "date":
        return f'<c r="{ref}" s="1"><v>{(value - dt.date(1899, 12, 30)).days}</v></c>'
    if kind == "inline":
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>'
    return f'<c r="{ref}" t="s"><v>{value}</v></c>'


def tiny_workbook(rows_xml: str, strings: list[str]) -> bytes:
    """A minimal two-sheet workbook whose first listed sheet lives in part sheet2.xml."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    parts = {
        "xl/workbook.xml": f'<workbook {ns} xmlns:r="{rel}"><sheets>'
                           '<sheet name="Data" sheetId="1" r:id="rId7"/>'
                           '<sheet name="Other" sheetId="2" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{pkg}">'
            f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="rId7" Type="{rel}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            '</Relationships>',
        "xl/sharedStrings.xml": f"<sst {ns}>" + "".join(
            f'<si><t xml:space="preserve">{s}</t></si>' for s in strings) + "</sst>",
        "xl/worksheets/sheet1.xml": f'<worksheet {ns}><sheetData><row r="1">'
                                    '<c r="A1" t="inlineStr"><is><t>unrelated</t></is></c>'
                                    '</row></sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f"<worksheet {ns}><sheetData>{rows_xml}</sheetData></worksheet>",
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in parts.items():
            zf.writestr(name, text)
    return buf.getvalue()


def test_workbook_decoding(spark, tmp_path):
    strings = ["terminal_id", "terminal_type", "terminal_city", "terminal_address", "P00001",
               "POS", "Город ", "ул. Садовая, д. 1  "]
    rows = ('<row r="1">' + "".join(_cell(f"{c}1", i, "s") for i, c in enumerate("ABCD")) + "</row>"
            '<row r="2">' + _cell("A2", 4, "s") + _cell("B2", 5, "s") + _cell("C2", 6, "s")
            + _cell("D2", 7, "s") + "</row>"
            '<row r="3">' + _cell("A3", "A00002", "inline") + _cell("C3", "Село", "inline")
            + _cell("D3", "x &amp; y", "inline") + "</row>")
    folder = tmp_path / "wb"
    folder.mkdir()
    (folder / "terminals_20240301.xlsx").write_bytes(tiny_workbook(rows, strings))
    out = sorted(workbook.read_terminal_workbooks(spark, str(folder)).collect())
    assert [tuple(r) for r in out] == [
        ("A00002", None, "Село", "x & y", "terminals_20240301.xlsx"),
        ("P00001", "POS", "Город ", "ул. Садовая, д. 1  ", "terminals_20240301.xlsx")]


def test_large_workbook_is_not_held_as_parsed_xml():
    """Rows made up for the test, whose parsed elements would take tens of megabytes."""
    count = 20_000
    rows = "".join(f'<row r="{i}">{_cell(f"A{i}", i - 1, "s")}</row>' for i in range(1, count + 1))
    content = tiny_workbook(rows, [f"P{i:05d}" for i in range(count)])
    tracemalloc.start()
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        found = workbook.sheet_rows(zf, workbook.first_sheet_path(zf), workbook.shared_strings(zf))
        assert all(row == [f"P{i:05d}"] for i, row in enumerate(found))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < len(content) + 1_000_000


def test_blacklist_workbook_dates(spark, tmp_path):
    rows = ('<row r="1">' + _cell("A1", "date", "inline") + _cell("B1", "passport", "inline")
            + "</row>"
            '<row r="2">' + _cell("A2", dt.date(2024, 2, 29), "date")
            + _cell("B2", "1234 567890", "inline") + "</row>")
    folder = tmp_path / "bl"
    folder.mkdir()
    (folder / "passport_blacklist_20240301.xlsx").write_bytes(tiny_workbook(rows, []))
    out = workbook.read_blacklist_workbooks(spark, str(folder)).collect()
    assert [tuple(r) for r in out] == [(dt.date(2024, 2, 29), "1234 567890",
                                        "passport_blacklist_20240301.xlsx")]


def test_landing_stream_loads_each_file_once_across_restarts(spark, tmp_path):
    staged = tmp_path / "staged"
    write_csv(staged, "transactions_20240301.csv", DAY1)
    write_csv(staged, "transactions_20240302.csv", DAY2)
    write_csv(staged, "transactions_20240303.csv", ["7;2024-03-03 08:00:00;1,00;9000;PAYMENT;SUCCESS;E00001"])
    paths = drops.LandingPaths(landing=str(tmp_path / "landing"), archive=str(tmp_path / "archive"),
                               checkpoint=str(tmp_path / "checkpoint"), landed=str(tmp_path / "landed"),
                               quarantine=str(tmp_path / "quarantine"))
    (tmp_path / "landing").mkdir()
    for name in ("transactions_20240301.csv", "transactions_20240302.csv"):
        shutil.copy(staged / name, tmp_path / "landing" / name)
    drops.start_transaction_landing(spark, paths).awaitTermination()
    # restart with nothing new: nothing is loaded again
    drops.start_transaction_landing(spark, paths).awaitTermination()
    shutil.copy(staged / "transactions_20240303.csv", tmp_path / "landing" / "transactions_20240303.csv")
    drops.start_transaction_landing(spark, paths).awaitTermination()

    landed = drops.read_landed(spark, paths.landed, drops.LANDED_TRANSACTION_SCHEMA)
    expected, _ = csv_files.parse_transaction_files(spark, str(staged))
    assert sorted(landed.collect()) == sorted(expected.collect())
    bad = drops.read_landed_quarantine(spark, paths.quarantine)
    assert sorted(r["trans_id"] for r in bad.collect()) == ["3", "4", "6"]
    archived = [p.name for p in (tmp_path / "archive").rglob("*.csv")]
    assert "transactions_20240301.csv" in archived
