"""Table storage on plain Parquet folders: append, overwrite, partition replacement and workspaces."""
