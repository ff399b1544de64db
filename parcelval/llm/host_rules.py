"""Quality rules judged per document and per host.

Each text is measured and held to base rules. Failures are then counted per
host, and a host's failure rate is shrunk towards the rate of all hosts by a
beta prior fitted to them, so a host with few documents isn't condemned by one
of them. Hosts whose shrunk rate is too high lose their remaining documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelval.session import cut_lineage

FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# A host goes when more than this share of its documents is expected to fail.
MOST_HOST_FAILURES = 0.5

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text, split at ASCII white space; none for null."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a window of three words found twice or more.

    Windows are compared by 64-bit hash. Where two agree, all are sorted with
    their positions, so equal ones are neighbours, and the words covered are
    the union of the repeated windows' spans.
    """
    def hashes(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(w) - 2),
                           lambda i: F.xxhash64(F.get(w, i - 1), F.get(w, i), F.get(w, i + 1)))

    def repeated(s: Column) -> Column:
        return F.filter(s, lambda x, i: (F.get(s, i - 1)["hash"] == x["hash"]) | (F.get(s, i + 1)["hash"] == x["hash"]))

    def covered(starts: Column) -> Column:
        return F.aggregate(starts, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")), lambda acc, at: F.struct(
            at.alias("last"), (acc["n"] + F.least(F.lit(3), at - acc["last"])).alias("n")))["n"]

    def count(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        starts = _bind(placed, lambda s: F.sort_array(F.transform(repeated(s), lambda x: x["at"])))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(starts))

    return F.when(F.size(words) < 3, 0).otherwise(_bind(hashes(words), count)).cast("long")


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.translate(line, SPACES, "") != "")
    return _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of every text and ``base_failed``, the verdict of the base rules.

    Null texts are measured as empty and fail for want of words.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    solid = F.translate(body, SPACES, "")
    facts = _bind(words_of(F.col(text)), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    few = F.col("n_words") < FEWEST_WORDS
    repetitive = 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    return (docs.withColumn("_facts", facts)
            .withColumns({"n_words": F.col("_facts")["n_words"],
                          "word_chars": F.char_length(solid).cast("long"),
                          "n_symbols": (F.char_length(solid) - F.char_length(F.translate(solid, SYMBOLS, ""))).cast("long"),
                          "n_dup_lines": repeated_lines(F.col(text)),
                          "n_repeat_words": F.col("_facts")["n_repeat_words"]})
            .withColumn("base_failed", few | repetitive).drop("_facts"))


def host_verdicts(measured: DataFrame, host: str = "source", most_failures: float = MOST_HOST_FAILURES) -> DataFrame:
    """Every host with its documents, failures, shrunk failure rate and verdict.

    The beta prior has the mean of all documents and a strength from the
    method of moments: the spread of the hosts' rates beyond what chance gives
    hosts of their sizes. Hosts that differ no more than by chance all get the
    common rate. Rows without a host are left out.
    """
    hosts = (measured.where(F.col(host).isNotNull()).groupBy(host)
             .agg(F.count("*").alias("documents"), F.sum(F.col("base_failed").cast("long")).alias("failures")))
    n, k = F.col("documents"), F.col("failures")
    mean = F.sum("failures") / F.sum("documents")
    totals = hosts.agg(mean.alias("mean"), F.sum("documents").alias("all"), F.count("*").alias("hosts"),
                       F.sum(k * k / n).alias("squares"), F.sum(n * n).alias("size_squares")).first()
    m, spread = totals["mean"] or 0.0, 0.0
    effective = (totals["all"] - totals["size_squares"] / totals["all"]) if totals["all"] else 0.0
    if effective > 0:
        between = totals["squares"] - totals["all"] * m * m - (totals["hosts"] - 1) * m * (1 - m)
        spread = max(0.0, between / effective)
    strength = max(0.0, m * (1 - m) / spread - 1) if spread > 0 else float("inf")
    rate = F.lit(m) if strength == float("inf") else (k + F.lit(m * strength)) / (n + F.lit(strength))
    return hosts.withColumn("failure_rate", rate).withColumn("host_failed", F.col("failure_rate") > most_failures)


def judge(measured: DataFrame, host: str = "source", most_failures: float = MOST_HOST_FAILURES) -> DataFrame:
    """Add ``host_failed`` and ``kept``: whether a document passes the base rules and so does its host.

    ``measured`` is read twice: pass a written table. Documents without a host
    are judged alone.
    """
    failed = cut_lineage(host_verdicts(measured, host, most_failures).where("host_failed").select(
        F.col(host).alias("_host"), "host_failed"))
    joined = measured.join(failed, F.col(host) == F.col("_host"), "left").drop("_host")
    return (joined.withColumn("host_failed", F.coalesce("host_failed", F.lit(False)))
            .withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed")))


def keep_good(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """``docs`` without the documents that the base rules or their host's verdict reject."""
    rows = docs.select(F.struct("*").alias("doc"), F.col(text).alias("body"), F.col(host).alias("host"))
    measured = cut_lineage(measure(rows, "body").select("doc", "host", "base_failed"))
    return judge(measured, "host").where("kept").select("doc.*")
