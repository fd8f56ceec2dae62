"""Search matching, BM25 scores against a brute-force computation, and postings."""

from __future__ import annotations

import math
from collections import Counter

import regex
from pyspark.sql import functions as F

from contrail import schemas
from contrail.operators import search
from contrail.sources import publish_table
from tests.frames import frame, rows_read

# Made-up aircraft records for the test.
OWNERS = ["WESTERLY AIRLINES CO", "westerly", "Sundial Airlines", "SUNDIAL AIR & CARGO", None, "  Northgate  ",
          "Søndervik Air", "SUNDIAL AIRLINES SUNDIAL"]
MAKERS = ["AVIORA", "Aviora", "aviora jets", "NORDWING", "AVIORA", None, "AVIORA", "AVIORA"]


def aircraft(spark):
    rows = [dict(TailNum=f"N{i}", Owner=o, Manufacturer=m, SerialNumber=str(i)) for i, (o, m) in
            enumerate(zip(OWNERS, MAKERS))]
    rows.append(dict(rows[2]))  # an exact repeat is a document of its own
    return frame(spark, schemas.AIRCRAFT, rows), rows


def toks(text):
    return [] if text is None else regex.findall(r"[\p{L}\p{Nd}]+", text.lower())


def brute_force(rows, criteria):
    """BM25 computed directly in Python over the records."""
    stats = {}
    for field in criteria:
        present = [toks(r.get(field)) for r in rows if r.get(field) is not None]
        stats[field] = (len(present), sum(map(len, present)) / len(present), present)
    out = {}
    for r in rows:
        score, ok = 0.0, True
        for field, text in criteria.items():
            qt = list(dict.fromkeys(toks(text)))
            ft = toks(r.get(field))
            if not set(qt) & set(ft):
                ok = False
            n_docs, avglen, present = stats[field]
            tf = Counter(ft)
            for t in qt:
                if tf[t]:
                    n = sum(1 for p in present if t in p)
                    idf = math.log(1 + (n_docs - n + 0.5) / (n + 0.5))
                    score += idf * tf[t] * 2.2 / (tf[t] + 1.2 * (0.25 + 0.75 * len(ft) / avglen))
        if ok:
            out.setdefault(r["TailNum"], []).append(score)
    return out


def test_scores_equal_brute_force(spark):
    df, rows = aircraft(spark)
    criteria = {"Owner": "sundial airlines", "Manufacturer": "aviora"}
    got = search.search_airplanes(df, criteria, size=100).collect()
    expected = brute_force(rows, criteria)
    assert sorted(r.TailNum for r in got) == sorted(t for t, s in expected.items() for _ in s)
    for r in got:
        assert math.isclose(r.score, expected[r.TailNum][0], rel_tol=1e-9)
    assert {r.total for r in got} == {len(got)}
    assert [r.position for r in sorted(got, key=lambda r: r.position)] == list(range(1, len(got) + 1))
    scores = [r.score for r in sorted(got, key=lambda r: r.position)]
    assert scores == sorted(scores, reverse=True)


def test_any_token_matches_within_a_field(spark):
    df, _ = aircraft(spark)
    got = {r.TailNum for r in search.search_airplanes(df, {"Owner": "westerly"}, size=100).collect()}
    assert got == {"N0", "N1"}


def test_empty_criteria_match_everything(spark):
    df, rows = aircraft(spark)
    page = search.search_airplanes(df, {"Owner": "", "Model": None}, size=100).collect()
    assert len(page) == len(rows) and {r.score for r in page} == {0.0}


def test_owner_order_puts_null_last_and_pages(spark):
    df, _ = aircraft(spark)
    all_rows = search.search_airplanes(df, {"Manufacturer": "aviora"}, by_owner=True, size=100).collect()
    owners = [r.Owner for r in sorted(all_rows, key=lambda r: r.position)]
    assert owners[-1] is None and owners[:-1] == sorted(owners[:-1])
    second = search.search_airplanes(df, {"Manufacturer": "aviora"}, by_owner=True, start=2, size=2).collect()
    assert sorted(r.position for r in second) == [3, 4]


def test_postings_count_terms_and_copies(spark):
    df, rows = aircraft(spark)
    postings = search.build_search_index(df, search.row_digest(schemas.AIRCRAFT_FIELDS), ["Owner"]).collect()
    sundial = [p for p in postings if p.term == "sundial"]
    assert sorted((p.tf, p.field_len, p.copies) for p in sundial) == [(1, 2, 2), (1, 3, 1), (2, 3, 1)]


def test_index_search_equals_scan_search(spark):
    import datetime as dt

    from tests.frames import flights, leg

    rows = [leg(f"N{i % 7}", num=str(i % 11), day=dt.date(2016, 1, 1 + i % 3), carrier=["ZX", "AA", "zx"][i % 3],
                origin=["SFG", "EAW", "SFG X"][i % 3], dest="EAW", FlightId=i, DepTime=900 + i) for i in range(60)]
    rows += [dict(rows[4])]  # a repeated record keeps its FlightId
    df = flights(spark, rows)
    postings = search.build_search_index(df, "FlightId", search.FLIGHT_SEARCH_FIELDS, sort_fields=["FlightDate"])
    stats = search.field_statistics(df, search.FLIGHT_SEARCH_FIELDS)
    order = [F.col("FlightDate").asc(), F.col("score").desc(), F.col("FlightId").asc()]
    for criteria in ({"Origin": "sfg", "Carrier": "ZX"}, {"Dest": "eaw", "FlightDate": dt.date(2016, 1, 2)},
                     {"TailNum": "n3", "FlightNum": "3"}, {}):
        scan = search.search(df, criteria, order, 0, 100).collect()
        indexed = search.indexed_search(postings, stats, df, F.col("FlightId"), criteria, order[:-1], 0,
                                        100).collect()
        scan.sort(key=lambda r: r.position)
        indexed.sort(key=lambda r: r.position)
        assert [(r.position, r.total, r.FlightId) for r in scan] == [(r.position, r.total, r.FlightId) for r in indexed]
        for a, b in zip(scan, indexed):
            assert math.isclose(a.score, b.score, rel_tol=1e-9, abs_tol=1e-12)
        # Pages of four cut between the copies of a record, too; one past the end is empty.
        pages = [search.indexed_search(postings, stats, df, F.col("FlightId"), criteria, order[:-1], start, 4).collect()
                 for start in range(0, min(len(scan), 12) + 1, 4)]
        paged = sorted((r.position, r.total, r.FlightId) for page in pages for r in page)
        assert paged == [(r.position, r.total, r.FlightId) for r in scan][:len(paged)] and len(paged) >= min(len(scan), 12)


def test_index_search_looks_up_only_the_ids_of_its_page(spark, scratch):
    from tests.frames import flights, leg

    path = f"{scratch}/indexed-flights"
    flights(spark, [leg("N1", origin="SFG", FlightId=i) for i in range(50)]).write.parquet(path)
    stored = spark.read.parquet(path)
    postings = search.build_search_index(stored, "FlightId", search.FLIGHT_SEARCH_FIELDS, sort_fields=["FlightDate"])
    stats = search.field_statistics(stored, search.FLIGHT_SEARCH_FIELDS)
    page = search.indexed_search(postings, stats, stored, F.col("FlightId"), {"Origin": "sfg"}, [F.col("FlightDate").asc()], 10, 3)
    assert "In(FlightId, [10,11,12])" in page._jdf.queryExecution().toString()


def test_common_terms_are_read_only_near_the_records_of_the_rarest(spark, scratch):
    df = spark.range(300_000).select(F.col("id").alias("FlightId"), F.lit("ZX").alias("Carrier"), F.when(F.col("id").isin(7, 150_000, 150_001), "9").otherwise("8").alias("FlightNum"))
    path = f"{scratch}/postings"
    publish_table(search.build_search_index(df, "FlightId", ["Carrier", "FlightNum"]).coalesce(1), path, ["field", "term", "doc_id"], "sorted")
    postings = spark.read.parquet(path)
    counts, stats = search.documents_per_term(postings), search.field_statistics(df, ["Carrier", "FlightNum"])
    found = search.query_postings(postings, counts, {"Carrier": ["zx"], "FlightNum": ["9"]})
    assert 0 < rows_read(found) < 0.5 * rows_read(postings.where("term = 'zx'"))
    pages = [search.indexed_search(postings, stats, df, F.col("FlightId"), {"Carrier": "zx", "FlightNum": "9"}, [F.col("score").desc()], 0, 9, c).collect()
             for c in (counts, None)]
    assert [r.FlightId for r in sorted(pages[0], key=lambda r: r.position)] == [7, 150_000, 150_001]
    assert sorted(pages[0]) == sorted(pages[1])
    assert search.indexed_search(postings, stats, df, F.col("FlightId"), {"Carrier": "zx", "FlightNum": "no"}, [], 0, 9, counts).count() == 0


def test_ranges_hold_all_ids_and_leave_out_the_widest_gaps():
    assert search.id_ranges([], 3) == [] and search.id_ranges([5], 3) == [(5, 5)]
    assert search.id_ranges([1, 2, 50, 52, 400], 3) == [(1, 2), (50, 52), (400, 400)]
    assert search.id_ranges([1, 2, 50, 52, 400], 2) == [(1, 52), (400, 400)]
