"""Line deduplication with levelled sorted runs of line hashes.

Documents arrive in batches. A batch's long lines become a run: one row per
line hash with the number of documents holding it and the largest of their ids,
sorted by hash. Each batch is first merge-anti-joined with the earlier runs:
lines that they lack start entries, known ones update theirs. A level that has
gathered ``FAN_OUT`` runs is compacted into one run of the next level, so a line
is rewritten once per level and few runs are open at a time. Repeated lines then
leave all documents but the last.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelval.session import cut_lineage

SPACES = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORTEST_KEY = 40
FEWEST_DOCUMENTS = 5
FAN_OUT = 4
BATCHES = 4


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACES)), UPPER, LOWER)


def key_hash(key: Column) -> Column:
    """Two independent hashes of a key, 96 bits together."""
    return F.struct(F.xxhash64(key).alias("h"), F.hash(key).alias("g"))


class LineRuns:
    """Runs of line hashes by level, each a written table.

    A line's first batch gives it an entry with ``documents`` and ``last_id``.
    Later batches that hold it add updates, which compaction folds into the
    entry. So ``new`` tells entries from updates, and every line has one entry.
    """

    def __init__(self, fan_out: int = FAN_OUT):
        self.fan_out = fan_out
        self.levels: list[list[DataFrame]] = [[]]

    def runs(self) -> list[DataFrame]:
        return [run for runs in self.levels for run in runs]

    @staticmethod
    def _merge(runs: list[DataFrame]) -> DataFrame:
        return (reduce(DataFrame.unionByName, runs).groupBy("line")
                .agg(F.sum("documents").alias("documents"), F.max("last_id").alias("last_id"), F.max("new").alias("new")))

    def add(self, lines: DataFrame) -> None:
        """Add a batch of distinct (``line``, ``id``) pairs; an id belongs to one batch only."""
        batch = lines.groupBy("line").agg(F.count("*").alias("documents"), F.max("id").alias("last_id"))
        if self.runs():
            batch = cut_lineage(batch)
            new = self.unseen(batch).select("*", F.lit(True).alias("new"))
            known = batch.join(self.entries().hint("merge"), "line", "left_semi").select("*", F.lit(False).alias("new"))
            self._place(new.unionByName(known), 0)
        else:
            self._place(batch.withColumn("new", F.lit(True)), 0)

    def _place(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(cut_lineage(run.sortWithinPartitions("line")))
        if len(self.levels[level]) == self.fan_out:
            full, self.levels[level] = self.levels[level], []
            self._place(self._merge(full), level + 1)

    def entries(self) -> DataFrame:
        """Every line that some run holds, once."""
        return reduce(DataFrame.unionByName, [run.where("new").select("line") for run in self.runs()])

    def unseen(self, lines: DataFrame) -> DataFrame:
        """The rows of ``lines`` whose line no run holds, by a merge join."""
        return lines.join(self.entries().hint("merge"), "line", "left_anti")

    def merged(self) -> DataFrame:
        """All runs as one."""
        runs = self.runs()
        return runs[0] if len(runs) == 1 else self._merge(runs)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text: str = "text", batches: int = BATCHES,
                        shortest: int = SHORTEST_KEY, fewest: int = FEWEST_DOCUMENTS) -> DataFrame:
    """``docs`` without lines repeated across documents, and ``n_lines`` and ``n_dropped``.

    Lines are the parts between newlines; null and empty texts are one empty
    line. A key of at least ``shortest`` code points found in at least
    ``fewest`` documents keeps its lines only in the document with the largest
    id. Rows that share an id count as one document; rows without an id are
    left as they are. Columns of ``docs`` named like the added ones are replaced.
    """
    split = lambda body: F.split(F.coalesce(body, F.lit("")), "\n", -1)
    keys = F.transform(F.filter(F.transform(split(F.col(text)), line_key), lambda k: F.char_length(k) >= shortest), key_hash)
    found = cut_lineage(docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.explode(
        F.array_distinct(keys)).alias("line")).distinct())
    runs = LineRuns()
    for batch in range(batches):
        runs.add(found.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == batch))
    repeated = cut_lineage(runs.merged().where(F.col("documents") >= fewest).select("line", "last_id"))
    drops = cut_lineage(found.join(repeated, "line").where("id != last_id")
                        .groupBy("id").agg(F.collect_list("line").alias("drops")))
    # The drops grow with the corpus, so they are merged in at every size; texts travel once, not yet split.
    rows = (docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id")).join(drops.hint("merge"), "id", "left")
            .withColumn("lines", split(F.col("doc")[text])))
    stay = F.when(F.col("drops").isNull(), F.col("lines")).otherwise(F.filter("lines", lambda line: ~(
        (F.char_length(line) >= shortest) & F.array_contains("drops", key_hash(line_key(line))))))
    kept = rows.withColumn("stay", stay)
    added = {text: F.array_join("stay", "\n"), "n_lines": F.size("lines").cast("long"),
             "n_dropped": (F.size("lines") - F.size("stay")).cast("long")}
    columns = [added[c].alias(c) if c in added else F.col("doc")[c].alias(c) for c in docs.columns]
    return kept.select(*columns, *[c.alias(name) for name, c in added.items() if name not in docs.columns])
