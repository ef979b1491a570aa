"""Reusable operators composed from Spark DataFrame operations."""
