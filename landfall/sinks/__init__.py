"""Writers: the landed Parquet table with markers, and the topic publisher."""
