"""Transformations shared across jobs: geography lookups and reading latest values from the load logs."""
