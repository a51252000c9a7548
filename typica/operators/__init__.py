"""Distributed operators: quartiles, outlier repair, PCA, k-means, silhouette, profiles."""
