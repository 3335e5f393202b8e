"""Utilities for distributing joins, rankings and numeric computation across the cluster."""
