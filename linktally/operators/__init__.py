"""Transformations shared across jobs."""
