"""Business operators: DataFrames in, DataFrames out. No operator collects fact rows."""
