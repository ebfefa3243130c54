"""Readers for the raw feeds and the Parquet warehouse storage."""

from ledgerfold.sources.feeds import FEED_NAMES, FEED_SCHEMAS, Feeds, read_csv_feed, read_parquet_feed
from ledgerfold.sources.storage import (
    fresh_folder,
    read_table,
    storage_root,
    table_exists,
    table_path,
    write_report,
    write_table,
)

__all__ = [
    "FEED_NAMES",
    "FEED_SCHEMAS",
    "Feeds",
    "fresh_folder",
    "read_csv_feed",
    "read_parquet_feed",
    "read_table",
    "storage_root",
    "table_exists",
    "table_path",
    "write_report",
    "write_table",
]
