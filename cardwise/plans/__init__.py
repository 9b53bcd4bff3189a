"""End-to-end jobs. Each public job takes (spark, data_dir) — the folder that
holds the input tables as ``<name>.parquet`` — and returns a DataFrame."""
