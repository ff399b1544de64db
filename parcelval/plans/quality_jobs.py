"""Data-quality and snapshot-history jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelval.operators.history import change_log, merge_latest
from parcelval.operators.quality import repeated_keys, rule_violations, split_clean
from parcelval.plans import tables
from parcelval.schema import PARCEL_ATTRIBUTES, PARCEL_COLUMNS
from parcelval.session import run_dir

KEY = ["parcelid", "snapshot_year"]


def validate_property_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule violation of the raw snapshots; violating rows go to a quarantine table."""
    snaps = tables.snapshots(spark, folder)
    out = run_dir(spark, "snapshot_validation")
    clean, quarantine = split_clean(snaps, KEY)
    clean.write.mode("errorifexists").parquet(f"{out}/clean")
    quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return rule_violations(snaps, KEY).unionByName(repeated_keys(snaps, KEY, "parcelid"))


VIOLATIONS_SQL = """
SELECT parcelid, snapshot_year, 'hashottuborspa' AS column_name, hashottuborspa AS bad_value
FROM parcel_snapshots WHERE hashottuborspa IS NOT NULL AND hashottuborspa <> 'true'
UNION ALL SELECT parcelid, snapshot_year, 'fireplaceflag', fireplaceflag
FROM parcel_snapshots WHERE fireplaceflag IS NOT NULL AND fireplaceflag <> 'true'
UNION ALL SELECT parcelid, snapshot_year, 'taxdelinquencyflag', taxdelinquencyflag
FROM parcel_snapshots WHERE taxdelinquencyflag IS NOT NULL AND taxdelinquencyflag <> 'Y'
UNION ALL SELECT parcelid, snapshot_year, 'censustractandblock', censustractandblock
FROM parcel_snapshots WHERE censustractandblock IS NOT NULL AND NOT regexp_full_match(censustractandblock, '[0-9]{14}')
UNION ALL SELECT parcelid, snapshot_year, 'parcelid', CAST(parcelid AS VARCHAR) FROM (
  SELECT parcelid, snapshot_year, row_number() OVER (PARTITION BY parcelid, snapshot_year) AS r FROM parcel_snapshots)
WHERE r > 1
"""


def upsert_latest_parcel_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current state per parcel after applying the snapshots in year order.

    Each application writes a new version of the keyed state table, which the
    next application reads. Applying a snapshot again changes nothing.
    """
    snaps = tables.snapshots(spark, folder)
    years = sorted(r[0] for r in snaps.select("snapshot_year").distinct().collect())
    base = run_dir(spark, "parcel_state")
    state = None
    for version, year in enumerate(years):
        merged = merge_latest(state, snaps.where(F.col("snapshot_year") == year))
        path = f"{base}/v{version}"
        merged.write.mode("errorifexists").parquet(path)
        state = spark.read.parquet(path)
    return state


_STATE_COLS = ", ".join(c for c in PARCEL_COLUMNS if c != "snapshot_year")

LATEST_STATE_SQL = f"""
SELECT {_STATE_COLS}, first_year, last_year FROM (
  SELECT *, CAST(min(snapshot_year) OVER (PARTITION BY parcelid) AS INTEGER) AS first_year,
         CAST(max(snapshot_year) OVER (PARTITION BY parcelid) AS INTEGER) AS last_year,
         row_number() OVER (PARTITION BY parcelid ORDER BY snapshot_year DESC) AS r
  FROM parcel_snapshots)
WHERE r = 1
"""


def snapshot_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per parcel: added, removed, changed (with the changed columns) or unchanged from 2016 to 2017."""
    snaps = tables.snapshots(spark, folder)
    old = snaps.where(F.col("snapshot_year") == 2016).drop("snapshot_year")
    new = snaps.where(F.col("snapshot_year") == 2017).drop("snapshot_year")
    return change_log(old, new)


def _change_sql() -> str:
    cols = sorted(PARCEL_ATTRIBUTES)
    diffs = ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in cols)
    return f"""
WITH o AS (SELECT * FROM parcel_snapshots WHERE snapshot_year = 2016),
n AS (SELECT * FROM parcel_snapshots WHERE snapshot_year = 2017),
j AS (SELECT coalesce(o.parcelid, n.parcelid) AS parcelid, o.parcelid IS NOT NULL AS in_old,
             n.parcelid IS NOT NULL AS in_new, list_filter([{diffs}], lambda x: x IS NOT NULL) AS d
      FROM o FULL JOIN n ON o.parcelid = n.parcelid)
SELECT parcelid,
       CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed'
            WHEN len(d) > 0 THEN 'changed' ELSE 'unchanged' END AS change,
       CASE WHEN in_old AND in_new THEN d ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM j
"""


CHANGE_LOG_SQL = _change_sql()
