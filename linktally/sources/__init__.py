"""Schemas and shared storage utilities."""
