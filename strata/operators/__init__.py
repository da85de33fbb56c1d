"""DataFrame-to-DataFrame building blocks. Each takes and returns lazy
DataFrames; only gates and checks run Spark jobs of their own."""
