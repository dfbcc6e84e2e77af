"""The catalogue's jobs, one function per job taking ``(spark, tables_folder, ...)``."""
