"""Named jobs: each takes (spark, folder) and returns a DataFrame, with reference SQL beside it."""
