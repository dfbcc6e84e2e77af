"""marquee: a movie catalogue built from crawled web data with Spark.

Raw landed inputs (chart pages, search and details answers, a paged feed)
flow through append-only registries, bronze, silver and gold tables.  Jobs
live in ``marquee.plans`` and ``marquee.streaming``; they are composed from
column functions (``marquee.functions``), DataFrame operators
(``marquee.operators``), readers (``marquee.sources``) and writers
(``marquee.sinks``).
"""
