"""stationlens: Spark-native analytics for daily weather-station archives.

The package turns raw station archives (yearly reading files, the fixed-width
station file, month records, element inventories and wide daily summaries)
into a curated, station-enriched observations table, and computes the counts,
regional statistics, monthly profiles, dashboard tables, marts and next-day
forecasts that a climate-comparison project needs.  Everything is expressed
with the DataFrame API so that Catalyst plans it and it scales out.

Layout:

- ``sources``   readers and parsers for each raw table format
- ``functions`` column expressions and row filters
- ``operators`` DataFrame -> DataFrame building blocks (alignment, aggregates,
  windows, dashboards, marts, statistics, forecasting)
- ``sinks``     writers, layouts and keyed exports
- ``plans``     end-to-end jobs and named queries over an archive folder
- ``streaming`` incremental curation and continuous correction merges
"""

__version__ = "0.1.0"
