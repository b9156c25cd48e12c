"""Table and stream operators, each a function of DataFrames."""
