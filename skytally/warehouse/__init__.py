"""The warehouse table: narrow types, monthly partitions, rows sorted by place and time, and one-year retention."""
