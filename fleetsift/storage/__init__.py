"""Warehouse storage layer: Parquet tables that remain readable if a job is interrupted."""
