"""The steps of the recommender, as functions from DataFrames to DataFrames."""
