"""Raw feeds: their registry, batch reads, NDJSON ingestion and schema memory."""

from tributary.sources.feeds import FEEDS, Feed, feed, read_raw

__all__ = ["FEEDS", "Feed", "feed", "read_raw"]
