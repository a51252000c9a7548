"""typica: learn what normal activity looks like, as Spark jobs.

The library reads keyed numeric activity tables (CSV exports, wide-column
cell tables or raw login events), replaces outlying values with column
medians, reduces the features with PCA, picks the number of k-means
clusters by silhouette and writes one profile row per dense cluster: its
centre, size, distance statistics and the distance beyond which a row is
unusual.  Every stage is a DataFrame-in, DataFrame-out function that runs
distributed; only model-sized state (quartiles, a covariance matrix,
cluster centres) ever reaches the driver.
"""

from typica.config import EUCLIDEAN, SQUARED, ProfileSettings

__all__ = ["EUCLIDEAN", "SQUARED", "ProfileSettings"]
