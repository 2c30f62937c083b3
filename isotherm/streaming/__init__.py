"""Incremental maintenance of the last-reading table, in batches or from a stream."""

from isotherm.streaming.upsert import LastReadingTable, merge_files_in_order, merge_stream

__all__ = ["LastReadingTable", "merge_files_in_order", "merge_stream"]
