"""DataFrame -> DataFrame operators. Each works on batch DataFrames and, where
Spark allows it, on streaming DataFrames too."""
