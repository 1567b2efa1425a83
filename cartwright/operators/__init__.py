"""DataFrame-in, DataFrame-out operators of the recommender and its data work."""
