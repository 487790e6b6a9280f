"""alertlens: displacement-alert analytics as Spark DataFrame jobs.

Field partners upload spreadsheets of displacement alerts; every upload is a
full snapshot of its feed.  This package cleans those lines (null tokens, typed
dates, household counts, place spellings), resolves places against a commune
gazetteer, and summarises households and alerts per district or region over a
date range, with map layers, legends, exports and ingest monitoring.

Sub-packages:

* ``functions`` -- ``Column -> Column`` building blocks (text, dates, numbers,
  styling, geometry).  All are built-in Spark expressions.
* ``operators`` -- ``DataFrame -> DataFrame`` steps (null tokens, headers,
  place resolution, summaries, search, ordering, snapshot selection).
* ``sources`` -- readers for stored tables, workbooks, shapefiles and CSV
  gazetteers, and writers for CSV reports and GeoJSON features.
* ``plans`` -- end-to-end jobs composed from the above.
* ``streaming`` -- Structured Streaming ingest of landing snapshot files.
* ``jobs`` -- one function per named job taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
