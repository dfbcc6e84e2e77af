"""Streaming jobs: raw tables read as streams of files, results upserted into keyed tables."""
