"""Readers for the monitored tables and the message-bus envelope, batch and stream."""

from tidewatch.sources.tables import read_table, distinct_by, table_path, stream_table
from tidewatch.sources.bus import read_bus, messages, stream_bus

__all__ = ["read_table", "distinct_by", "table_path", "stream_table", "read_bus", "messages", "stream_bus"]
