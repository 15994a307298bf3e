"""Finance jobs: each a function of DataFrames, plus a runner over a table folder."""
