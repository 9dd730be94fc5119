"""Reports on the job market, the feed and ETL runs. Each report takes DataFrames and returns a DataFrame."""
