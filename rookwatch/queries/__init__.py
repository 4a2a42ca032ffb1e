"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

A data directory contains the tables `games`, `pgn_files`, `lookup_replies` and `watchlist`. Where
a query can be expressed in plain SQL, a constant next to it holds a DuckDB reference
implementation, written for clarity rather than scale. The tests compare the two.
"""
