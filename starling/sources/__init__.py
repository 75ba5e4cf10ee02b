"""Readers and writers with explicit schemas."""
from starling.sources.tables import (SCHEMAS, read_holdout, read_json_lines, read_lexicon, read_pair_csv,
                                     read_rating_csv, read_ratings, read_reviewer_json, read_reviewers, read_reviews, read_table,
                                     read_tips, read_venues)

__all__ = [
    "SCHEMAS", "read_table", "read_ratings", "read_holdout", "read_reviewers", "read_venues",
    "read_tips", "read_reviews", "read_lexicon", "read_rating_csv", "read_pair_csv",
    "read_json_lines", "read_reviewer_json",
    
]
