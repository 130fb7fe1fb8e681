"""Data quality reports. Parquet does not enforce constraints, so these checks find the rows that violate them."""
