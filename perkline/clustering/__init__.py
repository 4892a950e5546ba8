"""Distributed feature scaling, PCA, k-means, DBSCAN and silhouette scoring."""
