"""Feature space analysis: PCA, nearest neighbours, clustering, silhouette scores and embeddings.

Each point is a row with ``sample_col`` and ``features`` columns. Operators that process multiple
independent spaces at once also expect a ``space`` key column, which may be of any type.
"""
