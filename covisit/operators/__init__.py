"""DataFrame -> DataFrame building blocks of the recommender."""
