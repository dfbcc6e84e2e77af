"""Readers: files with declared schemas, streams of files, chart-page anchors, fetching, JDBC."""
