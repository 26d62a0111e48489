"""Writers: JSONL, CSV and Parquet outputs, dataset cards and landing folders."""
