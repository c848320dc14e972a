"""Table operators: every function maps DataFrames to a DataFrame and stays lazy."""
