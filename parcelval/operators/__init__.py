"""DataFrame operators: projections, joins, group features, dictionaries,
medians, profiling, spatial features, nearest neighbours, data quality,
snapshot history and holdout splits."""
