"""Reusable DataFrame jobs."""
