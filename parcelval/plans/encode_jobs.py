"""Jobs that encode flags and codes and derive row-level features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelval.functions.codes import FIXED_CODE_LISTS, decimal_number, digits_suffix
from parcelval.functions.flags import flag_is_valid
from parcelval.operators.columns import fill_categories, one_hot, one_hot_levels
from parcelval.operators.dictionary import code_dictionary, encode_offset, encode_with_dictionary, frequent_values
from parcelval.plans import features, tables
from parcelval.schema import CATEGORICAL_FEATURES, FLAG_COLUMNS
from parcelval.session import run_dir

KEY = ["parcelid", "snapshot_year"]

# Rows a code value needs within one snapshot to get its own dictionary id.
FREQUENT_THRESHOLDS = {"propertyzoningdesc": 5000, "propertycountylandusecode": 300}


def split_flag_rows(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, invalid): rows whose three flags are all null, a set value or a plain number, and the rest."""
    ok = F.lit(True)
    for c in FLAG_COLUMNS:
        ok = ok & flag_is_valid(F.col(c))
    marked = snapshots.withColumn("_flags_ok", ok)
    return (marked.where(F.col("_flags_ok")).drop("_flags_ok"),
            marked.where(~F.col("_flags_ok")).drop("_flags_ok"))


def flag_to_number(spark: SparkSession, folder: str) -> DataFrame:
    """Flags as numbers; rows with text that is not a flag value go to a quarantine table."""
    valid, invalid = split_flag_rows(tables.snapshots(spark, folder))
    invalid.write.mode("errorifexists").parquet(run_dir(spark, "flag_quarantine"))
    return features.with_flags_as_numbers(valid).select(*KEY, *FLAG_COLUMNS)


_PLAIN = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"


def _flag_number_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN {c} IN ('true', 'Y') THEN 1.0 "
            f"WHEN regexp_full_match({c}, {_PLAIN}) THEN CAST({c} AS DOUBLE) END AS {c}")


def _flag_valid_sql(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ('true', 'Y') OR regexp_full_match({c}, {_PLAIN}))"


FLAGS_AS_NUMBERS_SQL = f"""
SELECT parcelid, snapshot_year, {", ".join(_flag_number_sql(c) for c in FLAG_COLUMNS)}
FROM parcel_snapshots
WHERE {" AND ".join(_flag_valid_sql(c) for c in FLAG_COLUMNS)}
"""


def flag_to_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """Flags as 0/1 indicators for profiling; never fails."""
    return features.with_flag_indicators(tables.snapshots(spark, folder)).select(*KEY, *FLAG_COLUMNS)


FLAG_INDICATORS_SQL = """
SELECT parcelid, snapshot_year,
       CASE WHEN length(hashottuborspa) > 0 THEN 1.0 ELSE 0.0 END AS hashottuborspa,
       CASE WHEN length(fireplaceflag) > 0 THEN 1.0 ELSE 0.0 END AS fireplaceflag,
       CASE WHEN taxdelinquencyflag = 'Y' THEN 1.0 ELSE 0.0 END AS taxdelinquencyflag
FROM parcel_snapshots
"""


def encode_fixed_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The nine closed code lists as dense integer codes."""
    return features.with_fixed_codes(tables.snapshots(spark, folder)).select(*KEY, *FIXED_CODE_LISTS)


def _fixed_code_sql(c: str, values: list[int]) -> str:
    arms = " ".join(f"WHEN {v} THEN {i}" for i, v in enumerate(values))
    return f"CAST(CASE WHEN {c} IS NULL THEN -1 ELSE CASE {c} {arms} ELSE {len(values)} END END AS INTEGER) AS {c}"


FIXED_CODES_SQL = f"""
SELECT parcelid, snapshot_year, {", ".join(_fixed_code_sql(c, v) for c, v in FIXED_CODE_LISTS.items())}
FROM parcel_snapshots
"""


def encode_min_offset(spark: SparkSession, folder: str) -> DataFrame:
    """regionidzip minus its minimum within the snapshot, as a small integer code."""
    return encode_offset(tables.snapshots(spark, folder), "regionidzip").select(*KEY, "regionidzip_code")


MIN_OFFSET_SQL = """
SELECT p.parcelid, p.snapshot_year,
       CAST(CASE WHEN p.regionidzip IS NULL OR m.m IS NULL THEN -1 ELSE trunc(p.regionidzip - m.m) END AS INTEGER)
         AS regionidzip_code
FROM parcel_snapshots p
LEFT JOIN (SELECT snapshot_year, min(regionidzip) AS m FROM parcel_snapshots GROUP BY 1) m USING (snapshot_year)
"""


def one_hot_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The three categorical codes replaced by one 0/1 column per observed value and a null column.

    The new column names are returned in the ``one_hot_columns`` metadata of
    the output's key column and are the columns after the key.
    """
    snaps = tables.snapshots(spark, folder).select(*KEY, *CATEGORICAL_FEATURES)
    levels = one_hot_levels(snaps, CATEGORICAL_FEATURES)
    encoded, names = one_hot(snaps, levels, null_indicator=True)
    return encoded.select(F.col("parcelid").alias("parcelid", metadata={"one_hot_columns": names}),
                          "snapshot_year", *names)


def merge_bath_and_area_columns(spark: SparkSession, folder: str) -> DataFrame:
    """bathroom_count and finishedsquarefeet50 as the larger of two columns each."""
    return features.with_merged_columns(tables.snapshots(spark, folder)).select(
        *KEY, "bathroom_count", "finishedsquarefeet50")


def full_bath_room_count(spark: SparkSession, folder: str) -> DataFrame:
    """Bathrooms of every parcel without its three-quarter baths; null where either count is."""
    return features.with_merged_columns(tables.snapshots(spark, folder)).select(*KEY, "full_bath_room_count")


def _max_sentinel_sql(a: str, b: str) -> str:
    return f"CASE WHEN greatest(coalesce({a}, -1), coalesce({b}, -1)) <> -1 THEN greatest(coalesce({a}, -1), coalesce({b}, -1)) END"


FULL_BATH_ROOMS_SQL = f"""
SELECT parcelid, snapshot_year,
       {_max_sentinel_sql("bathroomcnt", "calculatedbathnbr")} - threequarterbathnbr AS full_bath_room_count
FROM parcel_snapshots
"""

MERGED_COLUMNS_SQL = f"""
SELECT parcelid, snapshot_year,
       {_max_sentinel_sql("bathroomcnt", "calculatedbathnbr")} AS bathroom_count,
       {_max_sentinel_sql("finishedsquarefeet50", "finishedfloor1squarefeet")} AS finishedsquarefeet50
FROM parcel_snapshots
"""


def split_census_code(spark: SparkSession, folder: str) -> DataFrame:
    """The census code's block suffix, raw tract number and full code as numbers."""
    s = tables.snapshots(spark, folder)
    return s.select(*KEY,
                    digits_suffix(F.col("censustractandblock"), 9).alias("census_track_letter_half"),
                    decimal_number(F.col("rawcensustractandblock")).alias("census_track_front_half"),
                    decimal_number(F.col("censustractandblock")).alias("censustractandblock"))


_DECIMAL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def decimal_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_DECIMAL}) THEN CAST({c} AS DOUBLE) END"


CENSUS_PARTS_SQL = f"""
SELECT parcelid, snapshot_year,
       CASE WHEN regexp_full_match(substr(censustractandblock, 9), '[0-9]+')
            THEN TRY_CAST(substr(censustractandblock, 9) AS BIGINT) END AS census_track_letter_half,
       {decimal_sql("rawcensustractandblock")} AS census_track_front_half,
       {decimal_sql("censustractandblock")} AS censustractandblock
FROM parcel_snapshots
"""


def ratio_features(spark: SparkSession, folder: str) -> DataFrame:
    """Garage size, tax value shares and tax per square foot; null for undefined divisions."""
    return features.with_ratios(tables.snapshots(spark, folder)).select(
        *KEY, "average_garage_size", "structure_tax_value_ratio", "land_tax_value_ratio", "property_tax_per_sqft")


RATIOS_SQL = """
SELECT parcelid, snapshot_year,
       garagetotalsqft / nullif(garagecarcnt, 0) AS average_garage_size,
       structuretaxvaluedollarcnt / nullif(taxvaluedollarcnt, 0) AS structure_tax_value_ratio,
       landtaxvaluedollarcnt / nullif(taxvaluedollarcnt, 0) AS land_tax_value_ratio,
       taxamount / nullif(calculatedfinishedsquarefeet, 0) AS property_tax_per_sqft
FROM parcel_snapshots
"""


def guarded_area_per_room(spark: SparkSession, folder: str) -> DataFrame:
    """Finished area per room where the room count is at least one."""
    df = features.with_merged_columns(tables.snapshots(spark, folder)).transform(features.with_room_features)
    return df.select(*KEY, "derived_room_cnt", "avg_area_per_room", "derived_avg_area_per_room")


AREA_PER_ROOM_SQL = f"""
WITH b AS (
  SELECT *, bedroomcnt + ({_max_sentinel_sql("bathroomcnt", "calculatedbathnbr")}) AS derived_room_cnt
  FROM parcel_snapshots)
SELECT parcelid, snapshot_year, derived_room_cnt,
       CASE WHEN roomcnt >= 1 THEN calculatedfinishedsquarefeet / roomcnt END AS avg_area_per_room,
       CASE WHEN derived_room_cnt >= 1 THEN calculatedfinishedsquarefeet / derived_room_cnt END
         AS derived_avg_area_per_room
FROM b
"""


def linear_location_features(spark: SparkSession, folder: str) -> DataFrame:
    """Four rotated coordinate lines latitude + w * longitude."""
    return features.with_locations(tables.snapshots(spark, folder)).select(
        *KEY, "location_1", "location_2", "location_3", "location_4")


LOCATIONS_SQL = """
SELECT parcelid, snapshot_year,
       latitude + 1.0 * longitude AS location_1, latitude + -1.0 * longitude AS location_2,
       latitude + 0.5 * longitude AS location_3, latitude + -0.5 * longitude AS location_4
FROM parcel_snapshots
"""


def missing_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """1.0 where the finished area, total area or merged bathroom count is missing."""
    df = features.with_merged_columns(tables.snapshots(spark, folder)).transform(features.with_missing_indicators)
    return df.select(*KEY, "missing_finished_area", "missing_total_area", "missing_bathroom_cnt_calc")


MISSING_INDICATORS_SQL = """
SELECT parcelid, snapshot_year,
       CASE WHEN finishedsquarefeet12 IS NULL THEN 1.0 ELSE 0.0 END AS missing_finished_area,
       CASE WHEN finishedsquarefeet15 IS NULL THEN 1.0 ELSE 0.0 END AS missing_total_area,
       CASE WHEN bathroomcnt IS NULL AND calculatedbathnbr IS NULL THEN 1.0 ELSE 0.0 END AS missing_bathroom_cnt_calc
FROM parcel_snapshots
"""


def fill_null_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The three categorical features with null replaced by 0.0."""
    s = tables.snapshots(spark, folder).select(*KEY, *CATEGORICAL_FEATURES)
    return fill_categories(s, CATEGORICAL_FEATURES, 0.0)


FILL_CATEGORIES_SQL = """
SELECT parcelid, snapshot_year, coalesce(heatingorsystemtypeid, 0.0) AS heatingorsystemtypeid,
       coalesce(propertylandusetypeid, 0.0) AS propertylandusetypeid,
       coalesce(airconditioningtypeid, 0.0) AS airconditioningtypeid
FROM parcel_snapshots
"""


def frequent_code_values(spark: SparkSession, folder: str) -> DataFrame:
    """Zoning and land-use code values frequent within a snapshot."""
    return frequent_values(tables.snapshots(spark, folder), FREQUENT_THRESHOLDS)


FREQUENT_VALUES_SQL = """
SELECT * FROM (
  SELECT 'propertyzoningdesc' AS column_name, snapshot_year, propertyzoningdesc AS value, count(*) AS count
  FROM parcel_snapshots WHERE propertyzoningdesc IS NOT NULL GROUP BY ALL HAVING count(*) >= 5000
  UNION ALL
  SELECT 'propertycountylandusecode', snapshot_year, propertycountylandusecode, count(*)
  FROM parcel_snapshots WHERE propertycountylandusecode IS NOT NULL GROUP BY ALL HAVING count(*) >= 300)
"""


def build_code_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """One dictionary per code column: frequent values of either snapshot numbered by byte order."""
    return code_dictionary(frequent_code_values(spark, folder))


CODE_DICTIONARY_SQL = f"""
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY encode(value) ) - 1 AS INTEGER) AS id
FROM (SELECT DISTINCT column_name, value FROM ({FREQUENT_VALUES_SQL}))
"""


def encode_frequent_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Zoning and land-use codes replaced by shared dictionary ids; rare or null give -1."""
    snaps = tables.snapshots(spark, folder)
    dictionary = code_dictionary(frequent_values(snaps, FREQUENT_THRESHOLDS))
    encoded = encode_with_dictionary(snaps, dictionary, ["propertyzoningdesc", "propertycountylandusecode"])
    return encoded.select(*KEY, "propertyzoningdesc_id", "propertycountylandusecode_id")


FREQUENT_CODES_SQL = f"""
WITH d AS ({CODE_DICTIONARY_SQL})
SELECT p.parcelid, p.snapshot_year,
       CAST(coalesce(z.id, -1) AS INTEGER) AS propertyzoningdesc_id,
       CAST(coalesce(l.id, -1) AS INTEGER) AS propertycountylandusecode_id
FROM parcel_snapshots p
LEFT JOIN d z ON z.column_name = 'propertyzoningdesc' AND z.value = p.propertyzoningdesc
LEFT JOIN d l ON l.column_name = 'propertycountylandusecode' AND l.value = p.propertycountylandusecode
"""
