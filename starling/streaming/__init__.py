"""Structured Streaming jobs: incremental business rating means."""

from starling.streaming.rating_means import KeyedMeansTable, rating_changes, read_rating_stream, start_rating_means

__all__ = ["KeyedMeansTable", "rating_changes", "read_rating_stream", "start_rating_means"]
