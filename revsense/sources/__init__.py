"""Readers for the stored tables, the labelled corpus and the review topic."""

from revsense.sources.tables import read_or_create, read_or_empty, read_table, table_path
from revsense.sources.topic import read_review_stream, read_topic_archive

__all__ = ["read_or_create", "read_or_empty", "read_review_stream", "read_table", "read_topic_archive", "table_path"]
