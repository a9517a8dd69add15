"""Readers and writers for raw Parquet files, CSV transfer files and the trips table."""
