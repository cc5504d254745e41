"""The queries and jobs, as functions of (spark, tables_dir) and of DataFrames."""
