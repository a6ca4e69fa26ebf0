"""Delivered files in all formats; their posts, workbooks and damages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pandas as pd
import pytest
from pyspark.sql import types as T

from reachlens.plans.exports import HEADERS, REJECTED, land_export_files
from reachlens.schema import POSTS
from reachlens.sources import named_tables, tables
from reachlens.sources.workbooks import sheet_rows
from tests.conftest import sf_dir

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006/relationships"


def _workbook(cells, sheet="Posts", shared="", about=""):
    """A workbook with an empty first sheet and ``cells`` (XML rows) on the second."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as book:
        names = f'<sheet name="Cover" r:id="a"/><sheet name="{sheet}" r:id="b"/>'
        book.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{DOCUMENT}">{about}<sheets>{names}</sheets></workbook>')
        links = '<Relationship Id="a" Target="worksheets/a.xml"/><Relationship Id="b" Target="/xl/worksheets/b.xml"/>'
        book.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PACKAGE}">{links}</Relationships>')
        styles = '<numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm"/><numFmt numFmtId="165" formatCode="0.0&quot;days&quot;"/></numFmts>'
        formats = "".join(f'<xf numFmtId="{i}"/>' for i in (0, 22, 164, 165))
        book.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}">{styles}<cellXfs>{formats}</cellXfs></styleSheet>')
        book.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{shared}</sst>')
        for name, rows in (("a", ""), ("b", cells)):
            book.writestr(f"xl/worksheets/{name}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>')
    return out.getvalue()


def test_cells_of_every_kind():
    shared = "<si><t> plain </t></si><si><r><t>for</t></r><r><t>matted</t></r><rPh><t>aid</t></rPh></si>"
    cells = (
        '<row><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>'
        '<row><c r="B2" s="1"><v>45413.5416666667</v></c><c s="2"><v>1.5</v></c><c s="3"><v>1.5</v></c><c r="AA2"><v>7</v></c></row>'
        '<row><c t="inlineStr"><is><t>a_x000D_b_x005F_x0041_</t></is></c><c t="e"><v>#N/A</v></c><c t="str"><v>sum</v></c><c t="b"><v>1</v></c></row>'
    )
    first, second, third = sheet_rows(_workbook(cells, shared=shared), "Posts")
    assert first == [" plain ", None, "formatted"]
    assert second == [None, "2024-05-01 13:00:00.000", "1899-12-31 12:00:00.000", "1.5", *[None] * 22, "7"]
    assert third == ["a\rb_x0041_", None, "sum", "1"]
    assert sheet_rows(_workbook(cells, shared=shared)) == []
    with pytest.raises(KeyError):
        sheet_rows(_workbook(cells, shared=shared), "Other")
    since_1904 = _workbook('<row><c s="1"><v>0</v></c></row>', about='<workbookPr date1904="1"/>')
    assert sheet_rows(since_1904, "Posts") == [["1904-01-01 00:00:00.000"]]


def _csv(posts, columns=None):
    return posts[columns or list(posts.columns)].to_csv(index=False, lineterminator="\r\n").encode()


def _parquet(posts):
    out = io.BytesIO()
    posts.to_parquet(out)
    return out.getvalue()


def _as_workbook(posts):
    def cell(value):
        if value is None or value != value:
            return "<c/>"
        if isinstance(value, pd.Timestamp):
            return f'<c s="1"><v>{(value - pd.Timestamp("1899-12-30")) / pd.Timedelta(days=1)!r}</v></c>'
        return f'<c t="inlineStr"><is><t>{value}</t></is></c>' if isinstance(value, str) else f"<c><v>{value}</v></c>"

    rows = [list(posts.columns), *posts.astype(object).itertuples(index=False, name=None)]
    return _workbook("".join(f"<row>{''.join(map(cell, row))}</row>" for row in rows))


def test_formats_give_equal_rows_and_broken_files_are_set_aside(spark):
    post = {h: "text" for h in HEADERS.values()} | {h: 12 for n, h in HEADERS.items() if POSTS[n].dataType == T.LongType()}
    post |= {"Engagement Rate": 8.25, "Post Timestamp": pd.Timestamp("2024-05-01 13:00:00"), "Post Content": ' two\nlines, "quoted" '}
    posts = pd.DataFrame([post, post | {"Post Content": None, "Likes": None, "Audience Age": None}])
    odd = posts.astype(object)
    odd.loc[1, ["Likes", "Audience Age", "Post Timestamp"]] = ["n/a", "", "12"]
    files = [
        (1, "csv", None, _csv(posts)), (2, "csv", None, _csv(posts, list(posts.columns)[::-1])), (3, "parquet", None, _parquet(posts)),
        (4, "xlsx", "Posts", _as_workbook(posts)), (5, "csv", None, _csv(odd)), (6, "csv", None, _csv(posts.iloc[:0])),
        (11, "csv", None, _csv(posts.drop(columns="Reach"))), (12, "csv", None, _csv(posts)[:-9]), (13, "parquet", None, b"PAR1"),
        (14, "xlsx", "Other", _as_workbook(posts)), (15, "xlsx", None, _as_workbook(posts)), (16, "csv", None, None), (17, "ods", None, b""),
        (18, "csv", None, b""), (19, "xlsx", "Posts", _as_workbook(posts)[:-30]), (20, "csv", None, b'"open'),
    ]
    folder, store = tables.fresh_dir(spark, "exports-test"), named_tables.new_store("test")
    schema = "export_id long, file_name string, file_format string, sheet_name string, content binary"
    spark.createDataFrame([(i, f"file {i}", f, s, c) for i, f, s, c in files], schema).write.parquet(tables.table_path(folder, "export_files"))
    for _ in range(2):
        landed = land_export_files(spark, folder, store)
    got = {i: [tuple(r)[1:] for r in landed.where(f"export_id = {i}").orderBy("likes").collect()] for i in range(1, 7)}
    when = dt.datetime(2024, 5, 1, 13)
    value = lambda n: {"post_timestamp": when, "reported_engagement_rate": 8.25, "post_content": post["Post Content"]}.get(n, post[HEADERS[n]])
    full = {n: value(n) for n in HEADERS}
    partial = full | {"post_content": None, "likes": None, "audience_age": None}
    for i in (1, 2, 3, 4):
        assert got[i] == [tuple(partial.values()), tuple(full.values())], i
    assert got[5] == [tuple((partial | {"post_timestamp": None}).values()), tuple(full.values())] and got[6] == []
    rejected = {r.export_id: r.error for r in named_tables.read_table(spark, store, REJECTED).collect()}
    assert set(rejected) == set(range(11, 21)) and "Reach" in rejected[11]


def test_delivered_files_are_landed_or_rejected(spark):
    store = named_tables.new_store("test")
    landed = land_export_files(spark, sf_dir("sf0.01"), store)
    assert landed.schema.names == ["export_id", *HEADERS] and landed.where("post_id IS NULL").isEmpty()
    files = {r.export_id for r in tables.read_table(spark, sf_dir("sf0.01"), "export_files").select("export_id").collect()}
    kept = {r.export_id for r in landed.select("export_id").distinct().collect()}
    rejected = {r.export_id for r in named_tables.read_table(spark, store, REJECTED).collect()}
    assert kept | rejected == files and not kept & rejected
