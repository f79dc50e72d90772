"""Queries and jobs over a delivery folder, each a function of (spark, data_dir)."""
