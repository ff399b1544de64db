"""The property feature recipe, built from the column functions and operators.

Every step is a ``DataFrame -> DataFrame`` function so the recipe reads as a
chain of ``df.transform`` calls. Peer groups and neighbours are computed per
snapshot over all parcels, before any join to sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelval.functions.arith import guarded_ratio, merge_values, null_indicator, ratio, rotated
from parcelval.functions.codes import FIXED_CODE_LISTS, decimal_number, digits_suffix, fixed_code
from parcelval.functions.dates import month_of, quarter_of_month, year_offset
from parcelval.functions.flags import any_text_indicator, exact_value_indicator, flag_number
from parcelval.operators.groups import group_count, group_deviation

# Peer-group measures compared with their zip-code mean.
ZIP_MEASURES = [
    "lotsizesquarefeet",
    "yearbuilt",
    "calculatedfinishedsquarefeet",
    "structuretaxvaluedollarcnt",
    "landtaxvaluedollarcnt",
    "taxamount",
    "property_tax_per_sqft",
]

# Targets averaged over each parcel's nearest neighbours.
NEIGHBOUR_TARGETS = ["taxvaluedollarcnt", "finishedsquarefeet15", "yearbuilt", "roomcnt"]

# Weights of the rotated coordinate lines latitude + w * longitude.
LOCATION_WEIGHTS = [1.0, -1.0, 0.5, -0.5]


def neighbour_column(target: str) -> str:
    return f"neighbor_mean_{target}_wrt_latitude_longitude"


def bathroom_count(df: DataFrame) -> F.Column:
    return merge_values(F.col("bathroomcnt"), F.col("calculatedbathnbr"), "max", sentinel=-1)


def with_flags_as_numbers(df: DataFrame) -> DataFrame:
    return df.withColumns({c: flag_number(F.col(c)) for c in ("hashottuborspa", "fireplaceflag", "taxdelinquencyflag")})


def with_flag_indicators(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "hashottuborspa": any_text_indicator(F.col("hashottuborspa")),
        "fireplaceflag": any_text_indicator(F.col("fireplaceflag")),
        "taxdelinquencyflag": exact_value_indicator(F.col("taxdelinquencyflag"), "Y"),
    })


def with_fixed_codes(df: DataFrame, lists: dict[str, list[int]] | None = None) -> DataFrame:
    lists = lists or FIXED_CODE_LISTS
    return df.withColumns({c: fixed_code(F.col(c), values) for c, values in lists.items() if c in df.columns})


def with_merged_columns(df: DataFrame) -> DataFrame:
    """bathroom_count and finishedsquarefeet50 as the larger of two inputs; inputs dropped.

    full_bath_room_count is bathroom_count without the three-quarter baths.
    """
    return (df.withColumns({
        "bathroom_count": bathroom_count(df),
        "finishedsquarefeet50": merge_values(F.col("finishedsquarefeet50"), F.col("finishedfloor1squarefeet"),
                                             "max", sentinel=-1),
    }).withColumn("full_bath_room_count", merge_values(F.col("bathroom_count"), F.col("threequarterbathnbr"), "dif"))
            .drop("bathroomcnt", "calculatedbathnbr", "finishedfloor1squarefeet"))


def with_census_parts(df: DataFrame) -> DataFrame:
    return (df.withColumns({
        "census_track_letter_half": digits_suffix(F.col("censustractandblock"), 9),
        "census_track_front_half": decimal_number(F.col("rawcensustractandblock")),
        "censustractandblock": decimal_number(F.col("censustractandblock")),
    }).drop("rawcensustractandblock"))


def with_ratios(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "average_garage_size": ratio(F.col("garagetotalsqft"), F.col("garagecarcnt")),
        "structure_tax_value_ratio": ratio(F.col("structuretaxvaluedollarcnt"), F.col("taxvaluedollarcnt")),
        "land_tax_value_ratio": ratio(F.col("landtaxvaluedollarcnt"), F.col("taxvaluedollarcnt")),
        "property_tax_per_sqft": ratio(F.col("taxamount"), F.col("calculatedfinishedsquarefeet")),
    })


def with_room_features(df: DataFrame) -> DataFrame:
    """derived_room_cnt and the two guarded areas per room; needs bathroom_count."""
    derived = F.col("bedroomcnt") + F.col("bathroom_count")
    return df.withColumn("derived_room_cnt", derived).withColumns({
        "avg_area_per_room": guarded_ratio(F.col("calculatedfinishedsquarefeet"), F.col("roomcnt")),
        "derived_avg_area_per_room": guarded_ratio(F.col("calculatedfinishedsquarefeet"), F.col("derived_room_cnt")),
    })


def with_locations(df: DataFrame) -> DataFrame:
    return df.withColumns({f"location_{i + 1}": rotated(F.col("latitude"), F.col("longitude"), w)
                           for i, w in enumerate(LOCATION_WEIGHTS)})


def with_missing_indicators(df: DataFrame) -> DataFrame:
    """Null flags; needs bathroom_count."""
    return df.withColumns({
        "missing_finished_area": null_indicator(F.col("finishedsquarefeet12")),
        "missing_total_area": null_indicator(F.col("finishedsquarefeet15")),
        "missing_bathroom_cnt_calc": null_indicator(F.col("bathroom_count")),
    })


def with_zip_groups(df: DataFrame, min_group_size: int | None = None) -> DataFrame:
    """Zip-code group size and deviations within each snapshot; needs property_tax_per_sqft."""
    out = group_count(df, "regionidzip", within=["snapshot_year"])
    return group_deviation(out, "regionidzip", ZIP_MEASURES, within=["snapshot_year"],
                           min_group_size=min_group_size)


def with_date_parts(df: DataFrame, date: str = "transactiondate") -> DataFrame:
    """year offset, month and quarter of ``date``; the date itself is dropped."""
    return df.withColumns({
        "year": year_offset(F.col(date)),
        "month": month_of(F.col(date)),
    }).withColumn("quarter", quarter_of_month(F.col("month"))).drop(date)


def property_features(snapshots: DataFrame, centres: DataFrame | None = None,
                      neighbours: bool = True, min_group_size: int | None = None) -> DataFrame:
    """All derived features of the parcel snapshots, computed within each snapshot.

    ``centres`` (area_id, latitude, longitude) adds the nearest area and its
    distance; ``neighbours`` adds the five-nearest-neighbour means.
    """
    from parcelval.operators.knn import knn_weighted_means
    from parcelval.operators.spatial import assign_nearest_centre

    df = (snapshots.transform(with_ratios)
          .transform(with_merged_columns)
          .transform(with_census_parts)
          .transform(with_room_features)
          .transform(with_locations)
          .transform(with_missing_indicators))
    df = with_zip_groups(df, min_group_size)
    if centres is not None:
        df = assign_nearest_centre(df, centres)
    if neighbours:
        means = knn_weighted_means(snapshots, NEIGHBOUR_TARGETS, k=5, exclude_self=True,
                                   out_name=neighbour_column)
        df = df.join(means, on=["parcelid", "snapshot_year"], how="left")
    return df
