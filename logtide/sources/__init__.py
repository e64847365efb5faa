"""Data sources and sinks: log files, topics, archived tables and the metric store."""
