"""End-to-end jobs and named queries over an archive folder.

Each named query takes ``(spark, root)``: ``root`` is a folder holding the
delivered tables as ``<name>.parquet`` (readings, reading_fixes,
station_lines, inventory_lines, dly_lines, daily_summaries, country_lines,
state_lines).  Analytic queries read the curated observations from the
curated store (:mod:`stationlens.plans.store`), which curation writes once
per version of the raw tables; ingest jobs and parsers read the raw tables
themselves.
"""
