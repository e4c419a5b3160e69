"""DataFrame transformations that are independent of table names and output paths."""
