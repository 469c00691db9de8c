"""Sources and sinks for readings: feeds, streams, tables and the archive."""
