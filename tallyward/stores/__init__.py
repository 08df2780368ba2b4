"""Output storage: Parquet datasets that support overwrite, sync, append and upsert."""
