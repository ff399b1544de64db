"""How far the vocabularies of sources lie apart, by a cube of groups and terms.

A group is the documents of one language and source. The table of term shares,
groups by terms, is cut into slices of a few groups and a bounded number of
terms. A task owns one cell of a cube: a block of groups, another block of
groups and a block of terms. It gets the slices of both and compares every group
of the one with every group of the other; the sums of a pair's cells along the
terms are its divergence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelval.session import cut_lineage

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
FEWEST_DOCUMENTS = 3
TOP_TERMS = 200
UNIT = 1_000_000_000
BLOCK_GROUPS = 32
BLOCK_TERMS = 20_000
# Entries a task counts before it hands them on, and characters of a text read at a time.
HELD_ENTRIES = 500_000
PART_CHARS = 1_000_000


def terms_of(text: str) -> Iterator[list[str]]:
    """The terms of ``text`` in parts: runs of letters and of anything beyond ASCII, A-Z in lower case."""
    start = 0
    while start < len(text):
        end = start + PART_CHARS
        # A term that the cut would split belongs to the earlier part.
        if end < len(text) and (term := TERM.match(text, end)):
            end = term.end()
        yield TERM.findall(text[start:end].translate(LOWER))
        start = end


def count_terms(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Occurrences ``n`` of every ``term`` in the documents of every ``lang`` and ``source``, and ``docs`` holding it.

    Null counts as the empty string in all three columns. Every group also has
    a row without a term, so groups without any aren't lost. Rows that repeat
    are documents of their own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def rows() -> pa.RecordBatch:
            out = [(*group, None, 0, 0) for group in held]
            out += [(*group, term, n, found[term]) for group, (counts, found) in held.items() for term, n in counts.items()]
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out), (
                pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()))], names=["lang", "source", "term", "n", "docs"])

        for batch in batches:
            for body, *group in zip(*(column.to_pylist() for column in batch.columns)):
                counts, found = held.setdefault(tuple(group), (Counter(), Counter()))
                own = set()
                for terms in terms_of(body):
                    counts.update(terms)
                    own.update(terms)
                found.update(own)
            if sum(len(counts) for counts, _ in held.values()) > HELD_ENTRIES:
                yield rows()
        if held:
            yield rows()

    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (text, lang, source)]
    found = docs.select(*columns).toDF("text", "lang", "source").mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: str, total: str) -> Column:
    """The smoothed share of a term in billionths, one more than rounded down; exact for counts of any size."""
    return F.expr(f"1 + CAST({UNIT} AS DECIMAL(10, 0)) * CAST({n} + 1 AS DECIMAL(20, 0)) DIV CAST({total} AS DECIMAL(20, 0))")


def compare_cell(cell: pa.Table) -> pa.Table:
    """One cell of the cube: what its block of terms adds to the divergence of every pair of its groups.

    Each row is a slice: a group's shares of the terms that it has. Of all
    others in the block it has its ``default`` share.
    """
    rows = cell.to_pydict()
    default, blocks = np.array(rows["default"], np.int64), np.array(rows["block"])
    ids = [np.array(i or [], np.int64) for i in rows["ids"]]
    terms = np.unique(np.concatenate(ids))
    shares = np.repeat(default[:, None], len(terms), axis=1)
    for row, own, values in zip(shares, ids, rows["shares"]):
        row[np.searchsorted(terms, own)] = values or []
    unused = rows["width"][0] - len(terms)
    out = {"lang": [], "source": [], "item": [], "value": []}
    for i, source in enumerate(rows["source"]):
        others = np.flatnonzero(blocks != blocks[i] if rows["low"][0] != rows["high"][0] else np.arange(len(blocks)) != i)
        gaps = shares[i] - shares[others]
        values = (gaps * gaps // shares[others]).sum(axis=1) + unused * ((default[i] - default[others]) ** 2 // default[others])
        out["lang"] += [rows["lang"][0]] * len(others)
        out["source"] += [source] * len(others)
        out["item"] += [rows["source"][j] for j in others]
        out["value"] += values.tolist()
    return pa.table(out, pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())]))


def _pairs(groups: DataFrame, entries: DataFrame, terms: DataFrame) -> DataFrame:
    """The divergence ``value`` of every group (``lang``, ``source``) from every other ``item`` of its language."""
    sizes = groups.groupBy("lang").agg(F.ceil(F.count("*") / BLOCK_GROUPS).alias("blocks"))
    widths = terms.groupBy("lang", "part").agg(F.count("*").alias("width"))
    own = entries.groupBy("lang", "source", "part").agg(F.collect_list("id").alias("ids"), F.collect_list("p").alias("shares"))
    slices = (groups.join(sizes, "lang").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .join(widths, ["lang", "part"], "left").join(own, ["lang", "source", "part"], "left")
              .withColumn("block", F.pmod(F.xxhash64("source"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    cells = slices.select("lang", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "part", "block",
                          "source", F.coalesce("width", F.lit(0)).alias("width"), "default", "ids", "shares")
    return (cells.groupBy("lang", "low", "high", "part").applyInArrow(compare_cell, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def audit(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
          fewest: int = FEWEST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How far every source's terms lie from those of the other sources of its language, and which terms stand out.

    Only terms found in at least ``fewest`` documents of a language count. Rows
    of ``part`` ``pair`` give the divergence (``value``) from each other source
    (``item``), rows of ``term`` the ``top`` terms that the source uses more than
    its language does. ``rank`` starts at 1, the largest value first, ties by
    item. Nulls count as empty strings; a source without terms is compared too.
    """
    counted = cut_lineage(count_terms(docs, text, lang, source))
    of_lang = F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")
    common = counted.where("term IS NOT NULL").groupBy("lang", "term").agg(*of_lang).where(F.col("docs") >= fewest)
    terms = cut_lineage(common.select("lang", "term", "lang_n", F.monotonically_increasing_id().alias("id")))
    langs = terms.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("kept"))
    parts = F.greatest(F.ceil(F.col("kept") / BLOCK_TERMS), F.lit(1))
    terms = terms.join(langs, "lang").withColumns({
        "q": share("lang_n", "(lang_total + kept)"), "part": F.pmod(F.xxhash64("id"), parts)})
    used = cut_lineage(counted.join(terms.select("lang", "term", "id", "part", "q"), ["lang", "term"])
                       .select("lang", "source", "term", "id", "part", "q", "n"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("own"))
    groups = (counted.where("term IS NULL").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
              .withColumns({"kept": F.coalesce("kept", F.lit(0)), "total": F.coalesce("own", F.lit(0)) + F.coalesce("kept", F.lit(0))})
              .select("lang", "source", "total", parts.alias("parts"),
                      F.when(F.col("total") > 0, share("0", "total")).otherwise(1).alias("default")))
    groups = cut_lineage(groups)
    entries = used.join(groups.select("lang", "source", "total"), ["lang", "source"]).withColumn("p", share("n", "total"))
    pairs = _pairs(groups, entries, terms).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    marked = entries.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) DIV q").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).unionByName(ranked(marked).where(F.col("rank") <= top))
