"""Toxicity scores from boosted trees over a few dense features.

A lexicon of words and word beginnings that mark toxic texts is learned from
labelled documents. Features are how densely a text uses it, how near to words
of address, and how much it shouts, punctuates and obfuscates. Trees turn them
into a score, and an isotonic fit on other documents into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelval.session import cut_lineage

# Most labelled documents that the lexicon, the trees and the calibration are fitted on, each.
LEXICON_ROWS, TREE_ROWS, CALIBRATION_ROWS = 6_000, 12_000, 6_000
LEXICON_SIZE = 3_000
STEMS = (5, 6, 7)
FEWEST_TOXIC = 4
FEATURES = ["log_words", "hits", "density", "strength", "strongest", "hidden_hits", "near_you", "capitals",
            "exclamations", "punctuation", "obfuscated"]
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SECOND_PERSON = frozenset("you your yours yourself u ur tu te toi vous votre vos du dich dir dein deine ihr euch usted "
                          "ustedes tú ti su sus vosotros".split())
# Signs that stand in for letters.
STAND_INS = str.maketrans("013457@$!|", "oieastasii")
EDGES = ".,;:!?\"'()[]{}*#%&$<>|-_~`"


def terms(word: str) -> list[str]:
    """The word itself and its beginnings, marked as such."""
    return [word, *(word[:n] + "-" for n in STEMS if len(word) >= n)]


def learn_lexicon(labelled: Iterator[tuple[str, int]]) -> dict[str, float]:
    """The terms that occur far more often in toxic texts than in others, with their log odds."""
    toxic, clean, totals = Counter(), Counter(), Counter()
    for text, label in labelled:
        words = {w.strip(EDGES) for w in WORD.findall((text or "").lower())} - {""}
        (toxic if label else clean).update({t for w in words for t in terms(w)})
        totals[bool(label)] += 1
    from math import log

    odds = {t: log((n + 0.5) / (totals[True] + 1)) - log((clean[t] + 0.5) / (totals[False] + 1))
            for t, n in toxic.items() if n >= FEWEST_TOXIC}
    best = sorted((t for t in odds if odds[t] > 2.5), key=lambda t: (-odds[t] * toxic[t], t))[:LEXICON_SIZE]
    return {t: odds[t] for t in best}


def text_features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """The values of ``FEATURES``; all zero for a text without words."""
    from math import log1p

    raw = WORD.findall(text or "")
    if not raw:
        return [0.0] * len(FEATURES)
    hits, strength, strongest, hidden, near, obfuscated = 0, 0.0, 0.0, 0, 0, 0
    last_you, waiting = -99, []
    for i, token in enumerate(raw):
        word = token.lower().strip(EDGES)
        found = max((lexicon[t] for t in terms(word) if t in lexicon), default=0.0)
        if not word.isalpha() and word:
            plain = token.lower().translate(STAND_INS).strip(EDGES)
            plain = "".join(c for c in plain if c.isalpha())
            if plain != word and any(c.isalpha() for c in word):
                obfuscated += 1
                disguised = max((lexicon[t] for t in terms(plain) if t in lexicon), default=0.0)
                if disguised > found:
                    found = disguised
                    hidden += 1
        if word in SECOND_PERSON:
            last_you = i
            near += sum(i - at <= 4 for at in waiting)
            waiting = []
        if found:
            hits += 1
            strength += found
            strongest = max(strongest, found)
            if i - last_you <= 4:
                near += 1
            else:
                waiting = [*waiting[-3:], i]
    n, size = len(raw), len(text)
    return [log1p(n), float(hits), hits / n, strength / n, strongest, float(hidden), near / n,
            sum(w.isupper() for w in raw) / n, text.count("!") / size,
            sum(text.count(c) for c in ".,;:?\"'#*$%&") / size, obfuscated / n]


def measure(docs: DataFrame, lexicon: dict[str, float], id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's id with its ``features``, from the whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            values = [text_features(body.as_py(), lexicon) for body in rows.column(1)]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(values, pa.list_(pa.float64()))],
                                             names=["id", "features"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text).cast("string").alias("body"))
            .mapInArrow(run, f"id {id_type}, features array<double>").withColumnRenamed("id", id_col))


def _vectors(measured: DataFrame) -> DataFrame:
    split = measured.withColumns({f"_{name}": F.col("features")[i] for i, name in enumerate(FEATURES)})
    return VectorAssembler(inputCols=[f"_{name}" for name in FEATURES], outputCol="vector").transform(split)


def _first(labelled: DataFrame, part: int, rows: int, id_col: str) -> DataFrame:
    """At most ``rows`` rows of one of three disjoint parts of the labelled documents, in hash order."""
    order = F.xxhash64(F.col(id_col), F.lit("toxicity"))
    return labelled.where(F.pmod(order, F.lit(3)) == part).orderBy(order, id_col).limit(rows)


def score(docs: DataFrame, labelled_ids: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's id with ``score``, the probability that its text is toxic.

    ``labelled_ids`` holds ids and ``toxic`` (0 or 1) of the documents to learn
    from; ids must be unique there. Bounded samples of disjoint thirds serve
    the lexicon, the trees and the calibration. Null and empty texts are scored
    like any other. Where one of the thirds lacks toxic or other documents,
    every score is the share of toxic labels, 0 if there are none.
    """
    known = labelled_ids.where(F.col("toxic").isNotNull()).select(id_col, F.col("toxic").cast("double").alias("label"))
    labels = cut_lineage(docs.select(id_col).join(known, id_col).dropDuplicates([id_col]))
    samples = [_first(labels, part, rows, id_col) for part, rows in enumerate((LEXICON_ROWS, TREE_ROWS, CALIBRATION_ROWS))]
    if any(sample.select("label").distinct().count() < 2 for sample in samples):
        return docs.select(id_col, F.lit(labels.agg(F.avg("label")).first()[0] or 0.0).alias("score"))
    sample = samples[0]
    words = docs.select(id_col, text).join(F.broadcast(sample), id_col)
    lexicon = learn_lexicon((r[1], r[2]) for r in words.toLocalIterator())
    measured = cut_lineage(measure(docs, lexicon, id_col, text))
    fitted_on = _vectors(measured.join(F.broadcast(samples[1]), id_col)).cache()
    trees = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=20, maxDepth=4, stepSize=0.2, seed=7).fit(fitted_on)
    fitted_on.unpersist()

    def likelihood(rows: DataFrame) -> DataFrame:
        return trees.transform(_vectors(rows)).withColumn("raw", vector_to_array("probability")[1])

    held = likelihood(measured.join(F.broadcast(samples[2]), id_col))
    calibrated = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated").fit(
        held.select("raw", "label"))
    scored = calibrated.transform(likelihood(measured).select(id_col, "raw"))
    # Where calibration is flat, the trees' own order still tells documents apart.
    return scored.select(id_col, (F.lit(0.98) * F.col("calibrated") + F.lit(0.02) * F.col("raw")).alias("score"))
