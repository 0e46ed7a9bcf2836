"""Trade workbooks: reading their bytes and loading growing ledgers.  All trades are made up."""

import datetime as dt
import io
import os
import zipfile

from pricelens.plans.workbook_loads import load_trade_workbooks
from pricelens.schemas import UNREADABLE_WORKBOOKS, WORKBOOKS
from pricelens.sources.tables import read_table
from pricelens.sources.workbooks import HEADERS, SHEET, read_workbook_files, trades_of, with_workbook_trades

HEADER = list(HEADERS)
#: 45292 is 2024-01-01 as a workbook date.
DAY = 45292


def xlsx(rows, sheet="trades"):
    """The bytes of a made-up one-sheet workbook (shared strings for text, numbers inline)."""
    data = io.BytesIO()
    strings = sorted({v for r in rows for v in r if isinstance(v, str)})
    cells = []
    for i, r in enumerate(rows, start=1):
        cs = []
        for j, v in enumerate(r):
            ref = f"{chr(65 + j)}{i}"
            if v is None:
                continue
            if isinstance(v, str):
                cs.append(f'<c r="{ref}" t="s"><v>{strings.index(v)}</v></c>')
            else:
                cs.append(f'<c r="{ref}"><v>{v}</v></c>')
        cells.append(f'<row r="{i}">{"".join(cs)}</row>')
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(data, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                   f'<sheet name="{sheet}" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="ws" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">'
                   + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{"".join(cells)}'
                   "</sheetData></worksheet>")
    return data.getvalue()


def trade(n, **other):
    row = {"Date": DAY + n, "type": " Buy ", "amount": n + 0.5, "price": 2.0, "fee": 0.0} | other
    return [row[h] for h in HEADER]


def landed(spark, uploads):
    rows = [(i, path, "AAA", dt.datetime(2024, 1, day), data) for i, path, day, data in uploads]
    return spark.createDataFrame(rows, WORKBOOKS)


def test_cells_of_a_workbook():
    rows = [HEADER, trade(0.5), trade(1, amount="n/a"), trade(2, Date="2024-02-03 04:05:06"), trade(3, Date="soon"), trade(4, fee=None), trade(5, type="  ")]
    got = trades_of(xlsx(rows), SHEET, HEADERS)
    assert [(t["seq"], t["traded_at"].isoformat(), t["type"]) for t in got] == [(1, "2024-01-01T12:00:00+00:00", "buy"), (2, "2024-02-03T04:05:06+00:00", "buy")]


def test_broken_workbooks_have_no_trades():
    good = xlsx([HEADER, trade(1)])
    assert len(trades_of(good, SHEET, HEADERS)) == 1
    for data in (None, b"", b"text", good[:-40], xlsx([HEADER], sheet="notes"), xlsx([HEADER[:-1]]), xlsx([])):
        assert trades_of(data, SHEET, HEADERS) is None


def test_growing_ledger(spark, scratch):
    rows = [trade(n) for n in (1, 1, 2, 3, 4)]
    edited = [trade(9), *rows[1:]]
    first = [(1, "a", 1, xlsx([HEADER, *rows[:2]])), (2, "a", 3, xlsx([HEADER, *edited[:4]])), (3, "a", 2, xlsx([HEADER, *rows[:3]])), (4, "b", 1, b"broken"), (5, "b", 2, xlsx([HEADER, rows[0]]))]
    table, unreadable = f"{scratch}/t", f"{scratch}/u"
    added = load_trade_workbooks(spark, landed(spark, first), table, unreadable).collect()
    assert sorted((r.path, r.seq, r.workbook_id, r.amount) for r in added) == [("a", 1, 1, 1.5), ("a", 2, 1, 1.5), ("a", 3, 3, 2.5), ("a", 4, 2, 3.5), ("b", 1, 5, 1.5)]
    assert load_trade_workbooks(spark, landed(spark, first), table, unreadable).count() == 0
    more = [*first, (6, "a", 9, xlsx([HEADER, *rows]))]
    assert [(r.seq, r.workbook_id) for r in load_trade_workbooks(spark, landed(spark, more), table, unreadable).collect()] == [(5, 6)]
    assert [r.workbook_id for r in spark.read.schema(UNREADABLE_WORKBOOKS).parquet(unreadable).collect()] == [4]


def test_same_as_loading_one_upload_after_the_other(spark, odd, scratch):
    books = read_table(spark, odd, "workbooks")
    want, counts = [], {}
    for b in sorted(books.collect(), key=lambda b: (b.landed_at, b.workbook_id)):
        for t in trades_of(bytes(b.content), SHEET, HEADERS) or []:
            if t["seq"] > counts.get(b.path, 0):
                counts[b.path] = t["seq"]
                want.append((b.path, t["seq"], b.workbook_id, t["type"], t["amount"]))
    got = load_trade_workbooks(spark, books, f"{scratch}/t", f"{scratch}/u").collect()
    assert sorted((r.path, r.seq, r.workbook_id, r.type, r.amount) for r in got) == sorted(want)


def test_workbooks_from_a_folder(spark, scratch):
    folder = scratch.removeprefix("file:")
    os.makedirs(folder)
    with open(f"{folder}/desk.xlsx", "wb") as f:
        f.write(xlsx([HEADER, trade(1)]))
    (book,) = with_workbook_trades(read_workbook_files(spark, scratch)).collect()
    assert book.path.endswith("desk.xlsx") and [t.amount for t in book.trades] == [1.5]
