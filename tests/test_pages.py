"""Extraction from three page layouts built by hand (not captures of a real site)."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa

from sectorflow.functions import html
from sectorflow.plans import extract
from sectorflow.sources.raw import RAW_SCHEMAS

T = dt.datetime(2024, 1, 1, 8, 0, 0)

MENU = """<html><body><a href="/x.BK9999" title="outside">outside</a>
<li class="sub-items menu-industry_board-wrapper"><a href="/all">All</a><ul>
  <li><a href="/list.html#b-90.BK0420" title="航空机场">航空…</a></li>
  <li><a title="R&amp;D" href="/list.html#b-90.BK1027">R</a></li>
  <li><a href="/list.html#b-90.BK7777">untitled</a><br></li>
</ul></li>
<li class="sub-items menu-concept_board-wrapper"><a href="/all">All</a><a href="/b.BK0500" title="芯片">c</a></li>
<li class="sub-items menu-region_board-wrapper"><a href="/all">All</a></li>
</body></html>"""

LIST = """<div class="box hot-hy-list">
  <div><a href="/s/hy420.html" title="A">a</a></div><br>
  <a href="/s/hy1027.html" title="B">b</a>
  <a href="/s/hy42.html" title="C">c</a>
  <a href="/s/hy12345.html" title="D">d</a>
  <a href="/s/other.html" title="E">e</a>
  <a href="/s/hy77.html">f</a>
</div>"""

MEMBER = """<div id="dataview"><table><thead><tr><th><a>代码</a></th></tr></thead><tbody>
  <tr><td><a>600001</a><a><b>甲</b>银行</a><a>x</a><a>y</a><a>z</a></td></tr>
  <tr><td><a>000002</a><a>乙银行</a><a>x</a><a>y</a><a>z</a></td></tr>
  <tr><td><a>300003</a><a>incomplete</a></td></tr>
</tbody></table></div><a class="CLASS">下一页</a>"""


def catalog(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["catalog_pages"])


def member_pages(spark, classes):
    rows = []
    for i, cls in enumerate(classes, start=1):
        html = MEMBER.replace('<a class="CLASS">下一页</a>', "" if cls is None else f'<a class="{cls}">下一页</a>')
        rows.append((100 + i, "BK0001", i, T, html))
    return spark.createDataFrame(rows, RAW_SCHEMAS["member_pages"])


def test_menu_catalog(spark):
    pages = catalog(spark, [(1, "https://q.example/center/", T, MENU)])
    rows = sorted((r.bk_type, r.bk_code, r.bk_name, r.pos, r.url) for r in extract.sector_catalog(pages).collect())
    assert rows == [
        ("概念板块", "BK0500", "芯片", 1, extract.DETAIL_URL_PREFIX + "BK0500.html"),
        ("行业板块", "BK0420", "航空机场", 1, extract.DETAIL_URL_PREFIX + "BK0420.html"),
        ("行业板块", "BK1027", "R&D", 2, extract.DETAIL_URL_PREFIX + "BK1027.html"),
    ]


def test_industry_list_codes(spark):
    pages = catalog(spark, [(2, "https://s.example/hangye.html", T, LIST)])
    rows = [(r.pos, r.bk_code, r.bk_name) for r in extract.industry_catalog(pages).orderBy("pos").collect()]
    assert rows == [(0, "BK0420", "A"), (1, "BK1027", "B"), (2, "BK42", "C"), (3, "BK12345", "D")]


def test_rejects(spark):
    maintenance = "<html><body><p>maintenance</p></body></html>"  # made up for the test
    pages = catalog(spark, [(1, "https://q.example/center/", T, MENU),
                            (2, "https://s.example/hangye.html", T, LIST),
                            (3, "https://q.example/center/", T, maintenance)])
    rejects = extract.page_rejects(pages, member_pages(spark, ["next"]).limit(0))
    got = sorted((r.page_id, r.kind, r.pos, r.reason) for r in rejects.collect())
    assert got == [
        (1, "industry", 3, "missing_title"),
        (2, "list", 4, "missing_code"), (2, "list", 5, "missing_title"),
        (3, "concept", None, "missing_container"), (3, "industry", None, "missing_container"),
        (3, "region", None, "missing_container"),
    ]


def test_member_table_paging(spark):
    pages = member_pages(spark, ["next", "nolink", "next"])
    rows = sorted((r.page_no, r.pos, r.stock_code, r.stock_name) for r in extract.sector_members(pages).collect())
    assert rows == [(1, 0, "600001", "甲银行"), (1, 1, "000002", "乙银行"),
                    (2, 0, "600001", "甲银行"), (2, 1, "000002", "乙银行")]
    stops = extract.member_page_stops(pages).collect()[0]
    assert (stops.n_pages, stops.stop_page_no, stops.n_kept) == (3, 2, 2)


def test_missing_paging_link_is_the_last_page(spark):
    pages = member_pages(spark, ["next", None, "next"])
    assert extract.sector_members(pages).count() == 4


def test_links_keep_document_order_and_nested_text(spark):
    pages = member_pages(spark, ["next"])
    links = extract.extract_links(pages).orderBy("pos").collect()
    assert [r.text for r in links[:3]] == ["代码", "600001", "甲银行"]


def test_links_are_handed_back_after_every_few_pages(spark, monkeypatch):
    monkeypatch.setattr(html, "BLOCK_CHARS", 10)
    read = []

    def length(page):
        read.append(page)
        return {"n": len(page or "")}

    pages = pa.array(["a" * 6, None, "b" * 6, "c" * 30, "d"])
    blocks = html.extracted_blocks(iter([pages]), length, pa.struct([("n", pa.int64())]))
    assert next(blocks).to_pylist() == [{"n": 6}, {"n": 0}, {"n": 6}]
    assert len(read) == 3
    assert [b.to_pylist() for b in blocks] == [[{"n": 30}], [{"n": 1}]]

    rows = [(i, "BK0001", i, T, None if i == 3 else MEMBER.replace("600001", f"{i:06d}")) for i in range(8)]
    crawl = spark.createDataFrame(rows, RAW_SCHEMAS["member_pages"]).coalesce(1)
    found = {(r.page_id, r.stock_code) for r in extract.member_link_records(crawl).where("pos = 0").collect()}
    assert found == {(i, f"{i:06d}") for i in range(8) if i != 3}
