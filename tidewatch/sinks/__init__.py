"""Writers: output tables with quarantines, message publishing and console echo."""

from tidewatch.sinks.tables import path_exists, read_output, write_split, write_table
from tidewatch.sinks.console import echo

__all__ = ["path_exists", "read_output", "write_split", "write_table", "echo"]
