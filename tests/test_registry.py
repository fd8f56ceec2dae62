"""Registry page extraction: cell positions, entities, incomplete pages."""

from __future__ import annotations

import datetime as dt
from html.parser import HTMLParser

from pyspark.sql import functions as F

from contrail import schemas
from contrail.functions import html_cells, html_tables
from contrail.operators import registry
from tests.frames import frame


def page(serial=" 123 ", maker="<b>AVIORA &amp; SONS</b>", tables=6, owner="  Sundial &lt;Air&gt;  "):
    """A made-up registry page with the record cells at their positions."""
    def table(cells):
        return "<table><tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr></table>"
    t3 = [""] * 26
    t3[1], t3[5], t3[9], t3[25] = serial, maker, "AV-1", "1999"
    t4 = [""] * 10
    t4[1], t4[9] = owner, "TX"
    t5 = [""] * 6
    t5[1], t5[5] = "TURBOVANT", "T-9"
    parts = [table(["x"]), table(["y"]), table(["z"]), table(t3), table(t4), table(t5)]
    return "<html><body>" + "".join(parts[:tables]) + "</body></html>"


def test_extracts_cells_and_skips_incomplete_pages(spark):
    t0 = dt.datetime(2017, 1, 1)
    pages = frame(spark, schemas.REGISTRY_PAGES, [
        dict(TailNum="N1", fetched_at=t0, html=page()),
        dict(TailNum="N2", fetched_at=t0, html=page(tables=5)),
        dict(TailNum="N3", fetched_at=t0, html=None),
        dict(TailNum="N4", fetched_at=t0, html="<p>Not found</p>"),
        dict(TailNum="N5", fetched_at=t0, html=page(serial="")),
    ])
    got = {r.TailNum: r for r in registry.extract_aircraft_records(pages).collect()}
    assert set(got) == {"N1", "N5"}
    r = got["N1"]
    assert (r.SerialNumber, r.Manufacturer, r.Model, r.ManufacturerYear) == ("123", "AVIORA & SONS", "AV-1", "1999")
    assert (r.Owner, r.OwnerState, r.EngineManufacturer, r.EngineModel) == ("Sundial <Air>", "TX", "TURBOVANT", "T-9")
    assert got["N5"].SerialNumber == ""


def test_description_comes_from_the_latest_complete_page(spark):
    pages = frame(spark, schemas.REGISTRY_PAGES, [
        dict(TailNum="N1", fetched_at=dt.datetime(2017, 1, 1), html=page(serial="old")),
        dict(TailNum="N1", fetched_at=dt.datetime(2017, 1, 2), html=page(serial="new")),
        dict(TailNum="N1", fetched_at=dt.datetime(2017, 1, 3), html=None),
    ])
    rows = registry.registry_descriptions(registry.extract_aircraft_records(pages)).collect()
    assert len(rows) == 1 and rows[0].Description.SerialNumber == "new"
    assert rows[0].fetched_at == dt.datetime(2017, 1, 2) and rows[0].Description.TailNum == "N1"


def elements(html: str, name: str) -> list[str]:
    """Bodies of all elements in the order in which they begin, by the standard library's parser."""
    class Walker(HTMLParser):
        def __init__(self):
            super().__init__(convert_charrefs=False)
            self.open, self.found = [], []

        def handle_starttag(self, tag, attrs):
            end = self.getpos()[1] + len(self.get_starttag_text())
            if tag == name:
                self.found.append([end, None])
                self.open.append(self.found[-1])

        def handle_endtag(self, tag):
            if tag == name and self.open:
                self.open.pop()[1] = self.getpos()[1]

    walker = Walker()
    walker.feed(html)
    return [html[start:end] for start, end in walker.found]


def test_nested_tables_and_cells_are_numbered_in_document_order(spark):
    inner = "<TABLE class='x'><tr><td>in 1</td><td>in 2</td></tr></TABLE>"
    pages = [f"<p><table><tr><td>a</td><td>b {inner} c</td><td>d</td></tr></table><table><td>e</td></table>",
             f"<table>{inner}{inner}</table>", f"<table><td><table><td>{inner}</td></table></td><td>last</td></table> after",
             "<table><td>open", f"<table><td>open {inner}", "no table", "<table></table>"]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(pages)] + [(99, None)], "i int, html string")
    got = {r.i: r for r in df.select("i", html_tables("html").alias("tables"), html_cells("html").alias("cells")).collect()}
    for i, html in enumerate(pages):
        if "open" not in html:
            assert got[i].tables == elements(html, "table") and got[i].cells == elements(html, "td")
    assert got[4].tables == [f"<td>open {inner}", inner[17:-8]] and got[99].tables is None
    first = df.where("i = 0").select(html_cells(F.get(html_tables("html"), 0)).alias("cells")).first().cells
    assert [c for c in first if "<" not in c] == ["a", "in 1", "in 2", "d"]
