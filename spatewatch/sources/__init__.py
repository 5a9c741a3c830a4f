"""Readers and writers for the data sources: Parquet tables, NetCDF grids and CSV files."""
