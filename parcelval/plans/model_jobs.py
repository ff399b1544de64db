"""Training, tuning and scoring jobs on the enriched sales.

Training rows are the sales joined to their transaction year's snapshot,
with the date replaced by year offset, month and quarter; the key, the label
and the drop lists are not features. The valid side of a split is chosen by a
seeded hash of each row's values, and only the train side is trimmed of
outlier labels, so validation errors are honest.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Iterable
from multiprocessing.pool import ThreadPool
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelval.functions.rounding import round_score
from parcelval.operators import model as M
from parcelval.operators.columns import drop_feature_groups
from parcelval.operators.joins import enrich_sales
from parcelval.operators.split import holdout_split, trim_label
from parcelval.plans import features as FE
from parcelval.plans import scoring, tables
from parcelval.plans.ingest_jobs import scoring_frame
from parcelval.schema import CATEGORICAL_FEATURES, SALES_COLUMNS
from parcelval.session import cut_lineage, run_dir, work_dir
from parcelval.sources.store import export_csv_parts
from parcelval.sources.versions import new_version, newest_version

PASSTHROUGH = ["parcelid", "transactiondate", "recorded_at", "logerror"]
DATE_PARTS = ["year", "month", "quarter"]
SMOOTHING_DEFAULT = 17.0
# Model fits that run at a time; each alone leaves cores idle between its many short stages.
FITS_AT_ONCE = 4
T, R = TypeVar("T"), TypeVar("R")


def training_rows(sales: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Enriched sales with date parts next to the sale date (which is kept for reporting)."""
    enriched = enrich_sales(sales, snapshots)
    return enriched.withColumns({
        "year": (F.year("transactiondate") - F.lit(2016)).cast("int"),
        "month": F.month("transactiondate").cast("int"),
    }).withColumn("quarter", FE.quarter_of_month(F.col("month")))


def feature_names(rows: DataFrame) -> list[str]:
    """Learning columns: what the drop lists leave, without sale-only columns, plus date parts."""
    kept = drop_feature_groups(rows).columns
    return [c for c in kept if c not in PASSTHROUGH and c not in DATE_PARTS] + DATE_PARTS


def search_space(spark: SparkSession, folder: str) -> dict[str, dict[str, list[str]]]:
    """learner -> param -> candidate texts in position order (a fixed, small table)."""
    out: dict[str, dict[str, list[str]]] = {}
    rows = tables.search_space(spark, folder).dropDuplicates(["learner", "param", "position"]).collect()
    for r in sorted(rows, key=lambda r: (r["learner"], r["param"], r["position"])):
        out.setdefault(r["learner"], {}).setdefault(r["param"], []).append(r["value"])
    return out


def first_candidates(space: dict[str, list[str]]) -> dict[str, str]:
    return {p: values[0] for p, values in space.items()}


def split_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(trimmed train side, valid side) of the seeded 10% holdout of sale rows."""
    marked = holdout_split(rows, 0.1, 42, cols=SALES_COLUMNS)
    train = trim_label(marked.where(F.col("split") == "train"))
    valid = marked.where((F.col("split") == "valid") & F.col("logerror").isNotNull())
    return train.drop("split"), valid.drop("split")


def stored_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All training rows, joined and written once: both sides of a split and later scoring read them again."""
    return cut_lineage(training_rows(tables.sales(spark, folder), tables.snapshots(spark, folder)))


def assemble_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Model input: key, label and the assembled feature vector as an array.

    The column metadata of ``features`` names each position and lists the
    categorical ones.
    """
    rows = stored_rows(spark, folder).where(F.col("logerror").isNotNull())
    names = feature_names(rows)
    fills = M.missing_fills(rows, names)
    prep = M.preparation_stage(names, fills, [])
    assembled = M.VectorAssembler(inputCols=[f"f_{c}" for c in names], outputCol="features").transform(
        prep.transform(rows))
    meta = {"feature_names": names, "categorical": [c for c in names if c in CATEGORICAL_FEATURES]}
    return assembled.select("parcelid", "transactiondate", F.col("logerror").alias("label"),
                            vector_to_array("features").alias("features", metadata=meta))


def _train(spark: SparkSession, folder: str, learner: str) -> tuple[M.FitResult, DataFrame, DataFrame, str]:
    space = search_space(spark, folder)[learner]
    params = M.GbtParams.from_values(first_candidates(space))
    rows = stored_rows(spark, folder)
    names = feature_names(rows)
    train, valid = split_rows(rows)
    train, valid = train.persist(), valid.persist()
    categories = CATEGORICAL_FEATURES if learner == "gbt_categorical" else []
    result = M.fit_early_stopped(train, valid, names, params, categories)
    train.unpersist()
    valid.unpersist()
    out = run_dir(spark, f"train_{learner}")
    result.model.write().save(f"{out}/model")
    curve = spark.createDataFrame(
        [(i + 1, float(t), float(v)) for i, (t, v) in enumerate(zip(result.train_curve, result.valid_curve))],
        "iteration int, train_mae double, valid_mae double")
    curve.write.mode("errorifexists").parquet(f"{out}/curve")
    return result, train, valid, out


def train_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Validation-side predictions of the early-stopped squared-loss boosted trees."""
    result, _, valid, _ = _train(spark, folder, "gbt")
    return result.model.transform(valid).select("parcelid", "transactiondate", "logerror", "prediction")


def train_boosted_trees_categorical(spark: SparkSession, folder: str) -> DataFrame:
    """Validation-side predictions of the boosted trees with target-encoded categories."""
    result, _, valid, _ = _train(spark, folder, "gbt_categorical")
    return result.model.transform(valid).select("parcelid", "transactiondate", "logerror", "prediction")


def early_stopping_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Train and validation error after each tree, and the length early stopping keeps."""
    space = search_space(spark, folder)["gbt"]
    params = M.GbtParams.from_values(first_candidates(space))
    rows = stored_rows(spark, folder)
    train, valid = split_rows(rows)
    train, valid = train.persist(), valid.persist()
    names = feature_names(rows)
    fills = M.missing_fills(train, names)
    full = M.build_pipeline(names, fills, params).fit(train)
    valid_curve = M.prefix_errors(full, valid)
    train_curve = M.prefix_errors(full, train)
    best = M.kept_length(valid_curve, params.patience)
    train.unpersist()
    valid.unpersist()
    return spark.createDataFrame(
        [(i + 1, float(t), float(v), i + 1 == best) for i, (t, v) in enumerate(zip(train_curve, valid_curve))],
        "iteration int, train_mae double, valid_mae double, is_best boolean")


def grid(space: dict[str, list[str]]) -> list[dict[str, str]]:
    """Every combination, parameters ordered by name with the last varying fastest."""
    names = sorted(space)
    return [dict(zip(names, combo)) for combo in itertools.product(*[space[n] for n in names])]


def side_by_side(work: Callable[[T], R], items: Iterable[T], at_once: int) -> list[R]:
    """``work`` of every item in order, with the Spark jobs of up to ``at_once`` items running at a time."""
    with ThreadPool(at_once) as pool:
        return pool.map(inheritable_thread_target(SparkSession.active())(work), items, chunksize=1)


def tune_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Training and validation error of every 'gbt' grid point on one seeded split."""
    return tune_grid(spark, folder)[0]


def tune_grid(spark: SparkSession, folder: str, at_once: int = FITS_AT_ONCE) -> tuple[DataFrame, str]:
    """The errors of every grid point, and the folder with each one's kept model under its id.

    Grid points that differ only in the number of trees share one fit at the
    largest count: shorter ensembles are its first trees. Up to ``at_once``
    fits run at a time on the same cached rows.
    """
    space = search_space(spark, folder)["gbt"]
    combos = grid(space)
    rows = stored_rows(spark, folder)
    names = feature_names(rows)
    train, valid = split_rows(rows)
    train, valid = train.persist(), valid.persist()
    fills = M.missing_fills(train, names)
    out = run_dir(spark, "tune_gbt")
    groups: dict[tuple, list[int]] = {}
    for cid, combo in enumerate(combos):
        groups.setdefault(tuple(sorted((k, v) for k, v in combo.items() if k != "max_iter")), []).append(cid)

    def fit(members: list[int]) -> list[tuple]:
        longest = max(int(float(combos[c]["max_iter"])) for c in members)
        full = M.build_pipeline(names, fills, M.GbtParams.from_values(combos[members[0]]), max_iter=longest).fit(train)
        valid_curve = M.prefix_errors(full, valid)
        train_curve = M.prefix_errors(full, train)
        results = []
        for cid in members:
            p = M.GbtParams.from_values(combos[cid])
            best = M.kept_length(valid_curve[:p.max_iter], p.patience)
            M.first_trees(full, best).write().save(f"{out}/combination_{cid}")
            results.append((cid, combos[cid], float(train_curve[best - 1]), float(valid_curve[best - 1]), best))
        return results

    results = [row for rows in side_by_side(fit, groups.values(), at_once) for row in rows]
    train.unpersist()
    valid.unpersist()
    errors = spark.createDataFrame(sorted(results, key=lambda r: r[0]), "combination_id int, params map<string,string>, "
                                   "train_mae double, valid_mae double, best_iteration int")
    return errors, out


def folder_tag(folder: str) -> str:
    """A short name for a data folder, for what is stored about it."""
    return hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:16]


def _versions_path(spark: SparkSession, folder: str) -> str:
    """Where the refitted models of one data folder are published, one sub-folder per version."""
    return f"{work_dir(spark)}/models/refit_gbt/{folder_tag(folder)}"


def refit_model(spark: SparkSession, folder: str, rows: DataFrame | None = None) -> tuple[PipelineModel, int]:
    """Fit 'gbt' with first candidates on all trimmed rows and publish it as the newest version.

    ``rows`` has the folder's training rows where the caller needs them too.
    """
    params = M.GbtParams.from_values(first_candidates(search_space(spark, folder)["gbt"]))
    rows = trim_label(stored_rows(spark, folder) if rows is None else rows).persist()
    model = M.fit_full(rows, feature_names(rows), params)
    used = rows.count()
    rows.unpersist()
    with new_version(spark, _versions_path(spark, folder)) as version:
        model.write().save(f"{version}/model")
    return model, used


def latest_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The newest published model of ``folder``; an error when there is none or it can't be read."""
    return PipelineModel.load(f"{newest_version(spark, _versions_path(spark, folder))}/model")


def refit_on_all_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen candidates and training row count of the full refit (the model is saved)."""
    _, used = refit_model(spark, folder)
    space = search_space(spark, folder)["gbt"]
    return spark.createDataFrame([("gbt", p, v, used) for p, v in sorted(first_candidates(space).items())],
                                 "learner string, param string, value string, rows_used bigint")


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Features of a model refitted on all rows, ranked by importance (ties by name)."""
    ranked = sorted(M.importances(refit_model(spark, folder)[0]), key=lambda x: (-x[1], x[0]))
    return spark.createDataFrame([(n, v, i + 1) for i, (n, v) in enumerate(ranked)],
                                 "feature string, importance double, rank int")


def score_snapshots(model: PipelineModel, snapshots: DataFrame, copy_october: bool = True) -> DataFrame:
    """The wide submission table: each snapshot's parcels scored for October to December.

    With ``copy_october`` each row is scored once (month 10) and the score is
    copied to the later months; otherwise every month is scored on the same row.
    """
    months = scoring.TARGET_MONTHS[:1] if copy_october else scoring.TARGET_MONTHS
    rows = scoring_frame(snapshots, months[:1]).withColumn("snapshot_year", (F.col("year") + F.lit(2016)).cast("int"))
    for month in months:
        dated = rows.withColumns({"month": F.lit(month), "quarter": FE.quarter_of_month(F.lit(month))})
        rows = model.transform(dated).select(*rows.columns, round_score(F.col("prediction"), 4).alias(f"month_{month}"))
    scores = [F.col(f"month_{m if m in months else months[0]}").alias(f"month_{m}") for m in scoring.TARGET_MONTHS]
    return scoring.submission_table(rows.select("parcelid", "snapshot_year", *scores))


def export_scores(spark: SparkSession, wide: DataFrame, name: str) -> DataFrame:
    """Write the wide score table as headered CSV parts and read it back."""
    path = f"{run_dir(spark, name)}/submission"
    export_csv_parts(wide, path, header=True)
    return spark.read.option("header", "true").schema(wide.schema).csv(path)


def refit_and_score_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Refit on all trimmed rows, score both snapshots (October copied) and export the table."""
    model, _ = refit_model(spark, folder)
    return export_scores(spark, score_snapshots(model, tables.snapshots(spark, folder), True), "periods_copied")


def score_from_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score both snapshots with the newest published model, without training; an error when there is none."""
    model = latest_model(spark, folder)
    return export_scores(spark, score_snapshots(model, tables.snapshots(spark, folder), True), "periods_saved_model")


def score_periods_each_month(spark: SparkSession, folder: str) -> DataFrame:
    """Refit on all trimmed rows and score each of October, November and December."""
    model, _ = refit_model(spark, folder)
    return export_scores(spark, score_snapshots(model, tables.snapshots(spark, folder), False), "periods_each_month")


def target_encodings(rows: DataFrame, columns: list[str], smoothing: float) -> DataFrame:
    """(column_name, code, rows, mean_label, encoded) with encodings smoothed toward the overall mean."""
    coded = FE.with_fixed_codes(rows.select(*columns, "logerror"), {c: FE.FIXED_CODE_LISTS[c] for c in columns})
    stacked = coded.select("logerror", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("int").alias("code")) for c in columns])).alias("e"))
    stats = stacked.groupBy("e.column_name", "e.code").agg(F.count(F.lit(1)).alias("rows"),
                                                           F.avg("logerror").alias("mean_label"))
    overall = rows.agg(F.avg("logerror").alias("g")).withColumn("_k", F.lit(1))
    return (stats.withColumn("_k", F.lit(1)).join(F.broadcast(overall), "_k")
            .select("column_name", "code", "rows", "mean_label",
                    ((F.col("rows") * F.col("mean_label") + F.lit(smoothing) * F.col("g"))
                     / (F.col("rows") + F.lit(smoothing))).alias("encoded")))


def target_encode_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed mean-label encodings of the three categorical codes over the trimmed training rows."""
    rows = trim_label(enrich_sales(tables.sales(spark, folder), tables.snapshots(spark, folder)))
    return target_encodings(rows, CATEGORICAL_FEATURES, SMOOTHING_DEFAULT)


def _target_encoding_sql() -> str:
    from parcelval.plans.encode_jobs import _fixed_code_sql
    from parcelval.plans.join_jobs import ENRICHED_SALES_SQL
    codes = ", ".join(_fixed_code_sql(c, FE.FIXED_CODE_LISTS[c]) for c in CATEGORICAL_FEATURES)
    stacked = " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS code, logerror FROM c"
                                 for c in CATEGORICAL_FEATURES)
    return f"""
WITH r AS (SELECT * FROM ({ENRICHED_SALES_SQL}) WHERE abs(logerror) <= 0.4),
c AS (SELECT logerror, {codes} FROM r),
g AS (SELECT avg(logerror) AS g FROM r),
u AS ({stacked})
SELECT column_name, code, count(*) AS rows, avg(logerror) AS mean_label,
       (count(*) * avg(logerror) + {SMOOTHING_DEFAULT} * any_value(g.g)) / (count(*) + {SMOOTHING_DEFAULT}) AS encoded
FROM u, g GROUP BY column_name, code
"""


TARGET_ENCODING_SQL = _target_encoding_sql()
