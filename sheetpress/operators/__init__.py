"""Reusable DataFrame operations that implement the jobs."""
