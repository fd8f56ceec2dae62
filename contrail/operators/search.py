"""Field search with per-field BM25 relevance, and the term postings index.

Tokens are maximal runs of Unicode letters or digits, lower-cased.  A query
is a set of criteria ``{field: text}``; a record matches when every criterion
shares at least one token with its field (a date criterion must equal the
date exactly).  No criteria matches every record.

The score sums, over criteria and distinct query tokens ``t``::

    idf(t) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * len / avglen))

with ``idf(t) = ln(1 + (N - n + 0.5) / (n + 0.5))``, ``k1 = 1.2``, ``b = 0.75``,
after Robertson and Zaragoza (2009).  ``tf`` counts ``t`` in the field, ``len``
is the field's token count, ``N`` counts records whose field is not null,
``n`` those containing ``t``, and ``avglen`` is the mean ``len`` over them.  A
matched date criterion adds 1.0.

Scoring needs only the query's own tokens, so ``search`` is one scan: the
per-record term counts are computed in place, and the collection statistics
(N, n, avglen) are one global aggregate read back as scalar subqueries, which
Spark merges into a single job.  ``indexed_search`` gives the same page and
scores from a published postings table (``build_search_index``) and its
per-field statistics (``field_statistics``), reading only the postings of
the query's terms.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from contrail.functions import tokens
from contrail.operators.lookups import paginate

K1 = 1.2
B = 0.75

#: Records that a criterion may have for the others to be searched near their ids only, and ranges of ids to search.
FEW_RECORDS, MOST_RANGES = 10_000, 64

AIRPLANE_SEARCH_FIELDS = (
    "TailNum", "Owner", "OwnerState", "Manufacturer", "Model", "ManufacturerYear", "SerialNumber",
    "EngineManufacturer", "EngineModel",
)
POSTING_FIELDS = ("field", "term", "doc_id", "tf", "field_len", "copies")
FLIGHT_SEARCH_FIELDS = ("Carrier", "FlightDate", "Origin", "Dest", "TailNum", "FlightNum")


def query_tokens(text: str) -> list[str]:
    """Distinct tokens of a criterion, in first-seen order (driver-side, tiny)."""
    seen: list[str] = []
    for t in regex.findall(r"[\p{L}\p{Nd}]+", text.lower()):
        if t not in seen:
            seen.append(t)
    return seen


def _active(criteria: Mapping[str, object] | None) -> dict[str, object]:
    return {k: v for k, v in (criteria or {}).items() if v is not None and str(v) != ""}


def _is_date_field(df: DataFrame, field: str) -> bool:
    return isinstance(df.schema[field].dataType, DateType)


def match_filter(df: DataFrame, criteria: Mapping[str, object] | None) -> Column:
    """Boolean column: every non-empty criterion matches its field."""
    cond = F.lit(True)
    for field, value in _active(criteria).items():
        if _is_date_field(df, field):
            cond = cond & (F.col(field) == F.lit(value).cast("date"))
        else:
            terms = query_tokens(str(value))
            toks = tokens(F.col(field))
            cond = cond & F.coalesce(F.arrays_overlap(toks, F.array(*[F.lit(t) for t in terms])), F.lit(False))
    return cond


def term_count(toks: Column, term: str) -> Column:
    """Occurrences of ``term`` in a token array."""
    target = F.lit(term)
    return F.size(F.filter(toks, lambda x: x == target))


def relevance_score(df: DataFrame, criteria: Mapping[str, object] | None) -> Column:
    """The BM25 score column of each record for ``criteria``."""
    return _scored(df, criteria, with_total=False)[0]


def _scored(df: DataFrame, criteria: Mapping[str, object] | None, with_total: bool) -> tuple[Column, Column | None]:
    """(score column, match total column).  Every collection statistic, and the
    number of matches when asked for, comes from one global aggregate read back
    as a single scalar subquery."""
    score: Column = F.lit(0.0)
    stats = []
    for field, value in _active(criteria).items():
        if _is_date_field(df, field):
            score = score + F.when(F.col(field) == F.lit(value).cast("date"), F.lit(1.0)).otherwise(F.lit(0.0))
            continue
        toks = tokens(F.col(field))
        length = F.size(toks)
        present = F.col(field).isNotNull()
        n_docs = F.count_if(present)
        avglen = F.avg(F.when(present, length))
        for t in query_tokens(str(value)):
            tf = term_count(toks, t)
            n_t = F.count_if(present & F.array_contains(toks, F.lit(t)))
            stats.append((field, t, tf, length, n_docs, n_t, avglen))
    agg_cols = [F.count_if(match_filter(df, criteria)).alias("total")] if with_total else []
    for i, (_, _, _, _, n_docs, n_t, avglen) in enumerate(stats):
        agg_cols += [n_docs.alias(f"docs{i}"), n_t.alias(f"with_term{i}"), avglen.alias(f"avglen{i}")]
    if not agg_cols:
        return score, None
    collection = df.agg(F.struct(*agg_cols).alias("stats")).select("stats").scalar()
    for i, (field, t, tf, length, _, _, _) in enumerate(stats):
        big_n, small_n, avglen = collection[f"docs{i}"], collection[f"with_term{i}"], collection[f"avglen{i}"]
        idf = F.log(F.lit(1.0) + (big_n - small_n + F.lit(0.5)) / (small_n + F.lit(0.5)))
        norm = F.lit(K1) * (F.lit(1.0 - B) + F.lit(B) * length / avglen)
        term = idf * tf * F.lit(K1 + 1.0) / (tf + norm)
        score = score + F.when(F.col(field).isNotNull() & (tf > 0), term).otherwise(F.lit(0.0))
    return score, (collection["total"] if with_total else None)


def search(df: DataFrame, criteria: Mapping[str, object] | None, order: Sequence[Column],
           start: int, size: int) -> DataFrame:
    """Matching records with ``score``, one page under ``order``, with ``total``.

    Two passes over ``df``: the statistics-and-total aggregate, and the page.
    ``order`` may refer to ``score``; end it with a unique key.
    """
    score, total = _scored(df, criteria, with_total=True)
    scored = df.withColumn("score", score).where(match_filter(df, criteria))
    return paginate(scored, order, start, size, total=total)


def search_flights(flights: DataFrame, criteria: Mapping[str, object] | None, by_departure: bool = False,
                   start: int = 0, size: int = 15) -> DataFrame:
    """Flight search over Carrier, FlightDate, Origin, Dest, TailNum and FlightNum.

    Sorted by FlightDate then score; ``by_departure`` sorts by FlightDate,
    DepTime (nulls last), Carrier and FlightNum before the score.
    """
    if by_departure:
        order = [F.col("FlightDate").asc(), F.col("DepTime").asc_nulls_last(), F.col("Carrier").asc(),
                 F.col("FlightNum").asc(), F.col("score").desc(), F.col("FlightId").asc()]
    else:
        order = [F.col("FlightDate").asc(), F.col("score").desc(), F.col("FlightId").asc()]
    return search(flights, criteria, order, start, size)


def search_airplanes(aircraft: DataFrame, criteria: Mapping[str, object] | None, by_owner: bool = False,
                     start: int = 0, size: int = 5) -> DataFrame:
    """Aircraft search; by score, or by Owner (nulls last) then score with ``by_owner``."""
    if by_owner:
        order = [F.col("Owner").asc_nulls_last(), F.col("score").desc(), F.col("TailNum").asc(),
                 F.col("SerialNumber").asc()]
    else:
        order = [F.col("score").desc(), F.col("TailNum").asc(), F.col("Owner").asc(), F.col("SerialNumber").asc()]
    return search(aircraft, criteria, order, start, size)


def build_search_index(df: DataFrame, id_col: str | Column, fields: Sequence[str], sort_fields: Sequence[str] = ()) -> DataFrame:
    """Term postings ``field, term, doc_id, tf, field_len, copies`` of ``fields``.

    One row per (field, term, document).  Identical documents share a
    ``doc_id`` and are indexed once, with their number in ``copies``.
    ``field_len`` is the field's token count; date fields are indexed by
    their ISO text.  Term counts are taken inside each record, so the only
    shuffle is the one that folds identical documents together.
    ``sort_fields``, some of ``fields``, are added to each posting as text, so
    that a search can pick its page without reading the documents.
    """
    doc_id = F.col(id_col) if isinstance(id_col, str) else id_col
    dates = [f for f in fields if _is_date_field(df, f)]
    docs = (
        df.select(doc_id.alias("doc_id"), *[F.col(f).cast("string").alias(f) for f in fields])
        .groupBy("doc_id", *fields)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    keys = [F.col(f).alias(f"sort_{f}") for f in sort_fields]
    kept = ["doc_id", "copies", *[f"sort_{f}" for f in sort_fields]]
    long_form = docs.select("*", *keys).unpivot(kept, list(fields), "field", "text").where(F.col("text").isNotNull())
    field_tokens = F.when(F.col("field").isin(dates), F.array("text")).otherwise(tokens("text")) if dates \
        else tokens("text")
    with_tokens = long_form.select("field", *kept, field_tokens.alias("toks"))
    toks = F.col("toks")
    counted = F.transform(
        F.array_distinct(toks),
        lambda t: F.struct(t.alias("term"), F.size(F.filter(toks, lambda x: x == t)).cast("long").alias("tf")),
    )
    return with_tokens.select(
        "field", *kept, F.size(toks).alias("field_len"), F.explode(counted).alias("p")
    ).select("field", F.col("p.term").alias("term"), "doc_id", F.col("p.tf").alias("tf"), "field_len", "copies",
             *[F.col(f"sort_{f}").alias(f) for f in sort_fields])


def row_digest(cols: Sequence[str]) -> Column:
    """A 64-bit digest of a whole record, shared by identical records."""
    return F.xxhash64(*[F.col(c) for c in cols])


def date_criterion(value: dt.date | str) -> str:
    return value.isoformat() if isinstance(value, dt.date) else str(value)


def field_statistics(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``field, docs, total_len``: records with the field, and their summed token count."""
    dates = [f for f in fields if _is_date_field(df, f)]
    aggs = []
    for f in fields:
        present = F.col(f).isNotNull()
        length = F.lit(1) if f in dates else F.size(tokens(F.col(f)))
        aggs += [F.count_if(present).alias(f"docs_{f}"), F.sum(F.when(present, length)).alias(f"len_{f}")]
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"docs_{f}").alias("docs"),
                 F.coalesce(F.col(f"len_{f}"), F.lit(0)).cast("long").alias("total_len"))
        for f in fields
    ]))
    return df.agg(*aggs).select(stacked.alias("s")).select("s.field", "s.docs", "s.total_len")


def documents_per_term(postings: DataFrame) -> DataFrame:
    """``field, term, with_term``: how many records hold each term."""
    return postings.groupBy("field", "term").agg(F.sum("copies").alias("with_term"))


def id_ranges(ids: Sequence[int], most: int = MOST_RANGES) -> list[tuple[int, int]]:
    """At most ``most`` ranges that hold all of the sorted ``ids``, split at the widest gaps."""
    widest = sorted(sorted(range(1, len(ids)), key=lambda i: ids[i - 1] - ids[i])[:most - 1])
    return [(ids[a], ids[b - 1]) for a, b in zip([0, *widest], [*widest, len(ids)])] if ids else []


def holds_terms(terms: Mapping[str, Sequence[str]]) -> Column:
    """Whether a row of the index is about one of the terms of its field."""
    return reduce(or_, ((F.col("field") == field) & F.col("term").isin(list(found)) for field, found in terms.items()))


def query_postings(postings: DataFrame, term_documents: DataFrame, terms: Mapping[str, Sequence[str]]) -> DataFrame:
    """The postings of the query's terms that a match can have.

    The criterion that the fewest records can meet is looked up first.  If they
    are few, the other criteria's postings are read only near their ids:  a
    term's postings are stored by id, and the ranges of ids that Parquet keeps for
    every page of them let the scan skip the pages between.
    """
    counts = {row.field: row.n for row in term_documents.where(holds_terms(terms)).groupBy("field").agg(F.sum("with_term").alias("n")).collect()}
    rarest = min(terms, key=lambda field: counts.get(field, 0))
    if len(terms) == 1 or counts.get(rarest, 0) > FEW_RECORDS:
        return postings.where(holds_terms(terms))
    first_terms, others = {rarest: terms[rarest]}, {field: found for field, found in terms.items() if field != rarest}
    ids = sorted(row.doc_id for row in postings.where(holds_terms(first_terms)).select("doc_id").distinct().collect())
    near = reduce(or_, (F.col("doc_id").between(first, last) for first, last in id_ranges(ids)), F.lit(False))
    return postings.where(holds_terms(first_terms) | (holds_terms(others) & near))


def indexed_search(postings: DataFrame, stats: DataFrame, docs: DataFrame, doc_id: Column,
                   criteria: Mapping[str, object] | None, order: Sequence[Column], start: int,
                   size: int, term_documents: DataFrame | None = None) -> DataFrame:
    """The search of ``search`` answered from a postings index.

    Only the postings of the query's own (field, term) pairs are read, an
    ``IN`` filter that reaches the index scan, which is sorted by (field,
    term).  With ``term_documents``, as published beside the index, most
    postings of common terms are skipped too (``query_postings``).  Per document, the BM25 weights are summed and the matched criteria
    counted.  ``order`` names ``score`` and the sort fields that the postings
    carry; ``doc_id`` settles ties.  The ids on the page, ``size`` at most,
    are then looked up in ``docs``, every copy of a document included.
    """
    active = _active(criteria)
    if not active:
        everything = docs.withColumn("score", F.lit(0.0)).withColumn("doc_id", doc_id)
        return paginate(everything, [*order, F.col("doc_id")], start, size).drop("doc_id")
    date_fields = [f for f, v in active.items() if _is_date_field(docs, f)]
    terms = {field: [date_criterion(value)] if field in date_fields else query_tokens(str(value)) for field, value in active.items()}
    if term_documents is None:
        hits = postings.where(holds_terms(terms))
        term_docs = documents_per_term(hits)
    else:
        hits, term_docs = query_postings(postings, term_documents, terms), term_documents.where(holds_terms(terms))
    weighted = hits.join(term_docs, ["field", "term"]).join(stats, "field")
    avglen = F.col("total_len") / F.col("docs")
    idf = F.log(F.lit(1.0) + (F.col("docs") - F.col("with_term") + F.lit(0.5)) / (F.col("with_term") + F.lit(0.5)))
    bm25 = idf * F.col("tf") * F.lit(K1 + 1.0) / (
        F.col("tf") + F.lit(K1) * (F.lit(1.0 - B) + F.lit(B) * F.col("field_len") / avglen))
    weight = F.when(F.col("field").isin(date_fields), F.lit(1.0)).otherwise(bm25) if date_fields else bm25
    sort_fields = [c for c in postings.columns if c not in POSTING_FIELDS]
    matched = (
        weighted.groupBy("doc_id")
        # One weight per term of the query, added in a fixed order so that ties stay ties.
        .agg(F.sort_array(F.collect_list(F.struct("field", "term", weight.alias("weight")))).alias("_weights"),
             F.count_distinct("field").alias("_matched"), F.max("copies").alias("copies"), *[F.min(c).alias(c) for c in sort_fields])
        .where(F.col("_matched") == len(active))
        .withColumn("score", F.aggregate("_weights.weight", F.lit(0.0), lambda total, w: total + w))
        .select("doc_id", "copies", "score", *sort_fields)
    )
    order = [*order, F.col("doc_id")]
    earlier = F.sum("copies").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    on_page = (
        matched.orderBy(*order).limit(start + size).withColumn("before", F.coalesce(earlier, F.lit(0)))
        .where((F.col("before") < start + size) & (F.col("before") + F.col("copies") > start))
        .select("doc_id", "score", "before", matched.select(F.sum("copies")).scalar().alias("total"))
    ).collect()
    before, total = min(((row.before, row.total) for row in on_page), default=(start, 0))
    scores = docs.sparkSession.createDataFrame(
        [(row.doc_id, row.score) for row in on_page], f"doc_id {postings.schema['doc_id'].dataType.simpleString()}, score double")
    found = docs.withColumn("doc_id", doc_id).where(F.col("doc_id").isin([row.doc_id for row in on_page])).join(scores, "doc_id")
    page = paginate(found, order, start - before, size, total=F.lit(total).cast("long")).drop("doc_id")
    return page.withColumn("position", (F.col("position") + before).cast("int"))
