"""Declared schemas and the fixed column lists of the parcel and sales tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Snapshot columns in their stored order, with the types the jobs rely on.
# Codes and flags are kept as text so leading zeros, blanks and digits survive.
PARCEL_FIELDS: list[tuple[str, T.DataType]] = [
    ("parcelid", T.LongType()),
    ("snapshot_year", T.IntegerType()),
    ("airconditioningtypeid", T.DoubleType()),
    ("architecturalstyletypeid", T.DoubleType()),
    ("basementsqft", T.DoubleType()),
    ("bathroomcnt", T.DoubleType()),
    ("bedroomcnt", T.DoubleType()),
    ("buildingclasstypeid", T.DoubleType()),
    ("calculatedbathnbr", T.DoubleType()),
    ("decktypeid", T.DoubleType()),
    ("finishedfloor1squarefeet", T.DoubleType()),
    ("calculatedfinishedsquarefeet", T.DoubleType()),
    ("finishedsquarefeet12", T.DoubleType()),
    ("finishedsquarefeet13", T.DoubleType()),
    ("finishedsquarefeet15", T.DoubleType()),
    ("finishedsquarefeet50", T.DoubleType()),
    ("finishedsquarefeet6", T.DoubleType()),
    ("fips", T.DoubleType()),
    ("fireplacecnt", T.DoubleType()),
    ("fullbathcnt", T.DoubleType()),
    ("garagecarcnt", T.DoubleType()),
    ("garagetotalsqft", T.DoubleType()),
    ("hashottuborspa", T.StringType()),
    ("heatingorsystemtypeid", T.DoubleType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("lotsizesquarefeet", T.DoubleType()),
    ("poolcnt", T.DoubleType()),
    ("pooltypeid10", T.DoubleType()),
    ("pooltypeid7", T.DoubleType()),
    ("propertycountylandusecode", T.StringType()),
    ("propertylandusetypeid", T.DoubleType()),
    ("propertyzoningdesc", T.StringType()),
    ("rawcensustractandblock", T.StringType()),
    ("regionidcity", T.DoubleType()),
    ("regionidcounty", T.DoubleType()),
    ("regionidneighborhood", T.DoubleType()),
    ("regionidzip", T.DoubleType()),
    ("roomcnt", T.DoubleType()),
    ("storytypeid", T.DoubleType()),
    ("threequarterbathnbr", T.DoubleType()),
    ("typeconstructiontypeid", T.DoubleType()),
    ("unitcnt", T.DoubleType()),
    ("yardbuildingsqft17", T.DoubleType()),
    ("yardbuildingsqft26", T.DoubleType()),
    ("yearbuilt", T.DoubleType()),
    ("numberofstories", T.DoubleType()),
    ("fireplaceflag", T.StringType()),
    ("structuretaxvaluedollarcnt", T.DoubleType()),
    ("taxvaluedollarcnt", T.DoubleType()),
    ("assessmentyear", T.DoubleType()),
    ("landtaxvaluedollarcnt", T.DoubleType()),
    ("taxamount", T.DoubleType()),
    ("taxdelinquencyflag", T.StringType()),
    ("taxdelinquencyyear", T.DoubleType()),
    ("censustractandblock", T.StringType()),
]

PARCEL_SCHEMA = T.StructType([T.StructField(n, t, n not in ("parcelid", "snapshot_year")) for n, t in PARCEL_FIELDS])
PARCEL_COLUMNS = [n for n, _ in PARCEL_FIELDS]
PARCEL_TEXT_COLUMNS = [n for n, t in PARCEL_FIELDS if isinstance(t, T.StringType)]
PARCEL_DOUBLE_COLUMNS = [n for n, t in PARCEL_FIELDS if isinstance(t, T.DoubleType)]
# Every snapshot attribute, i.e. all columns but the (parcelid, snapshot_year) key.
PARCEL_ATTRIBUTES = [n for n in PARCEL_COLUMNS if n not in ("parcelid", "snapshot_year")]

SALES_FIELDS: list[tuple[str, T.DataType]] = [
    ("parcelid", T.LongType()),
    ("logerror", T.DoubleType()),
    ("transactiondate", T.DateType()),
    ("recorded_at", T.TimestampType()),
]
SALES_SCHEMA = T.StructType([T.StructField(n, t, n == "logerror") for n, t in SALES_FIELDS])
SALES_COLUMNS = [n for n, _ in SALES_FIELDS]

CENTRE_FIELDS: list[tuple[str, T.DataType]] = [
    ("area_id", T.LongType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
]
CENTRE_SCHEMA = T.StructType([T.StructField(n, t, False) for n, t in CENTRE_FIELDS])

SEARCH_SPACE_FIELDS: list[tuple[str, T.DataType]] = [
    ("learner", T.StringType()),
    ("param", T.StringType()),
    ("position", T.IntegerType()),
    ("value", T.StringType()),
]
SEARCH_SPACE_SCHEMA = T.StructType([T.StructField(n, t, False) for n, t in SEARCH_SPACE_FIELDS])

# Column groups removed before learning: sparse columns, columns judged not
# useful, and the open-ended codes together with their encoded ids.
DROP_MISSING = [
    "buildingclasstypeid",
    "architecturalstyletypeid",
    "storytypeid",
    "finishedsquarefeet13",
    "basementsqft",
    "yardbuildingsqft26",
]
DROP_UNUSEFUL = [
    "fireplaceflag",
    "decktypeid",
    "pooltypeid10",
    "typeconstructiontypeid",
    "regionidcounty",
    "fips",
]
DROP_BAD = [
    "propertycountylandusecode",
    "propertyzoningdesc",
    "propertycountylandusecode_id",
    "propertyzoningdesc_id",
]
KEY_AND_LABEL = ["parcelid", "logerror"]

FLAG_COLUMNS = ["hashottuborspa", "fireplaceflag", "taxdelinquencyflag"]
CATEGORICAL_FEATURES = ["heatingorsystemtypeid", "propertylandusetypeid", "airconditioningtypeid"]
