"""parcelval: property-valuation feature engineering and regression on Spark.

The library turns yearly assessor snapshots of parcels and recorded sales into
model features (flags, code dictionaries, ratios, peer-group deviations,
region and nearest-neighbour features), trains boosted-tree regressors with
Spark MLlib, and scores whole snapshots for a set of target months. Every
operator is a plain ``DataFrame -> DataFrame`` function that takes column
names and paths as arguments.
"""

__all__ = ["schema", "session"]
