"""smogwatch: air-quality analytics on Spark.

Landed API pages (locations, sensor details, daily readings) and reverse-geocoder
calls become typed bronze tables; bronze is staged into gold; five PM2.5 reports
rank cities and states by mean, variability and air-quality index category.

Every step is a DataFrame plan. Sub-packages:

- ``functions``: column expressions (sensor-list cleaning, exact rounding, AQI bands, time windows)
- ``sources``: landed-page readers and the paging logic that picks valid pages
- ``operators``: flattening, filters, joins, geocoding, aggregates, distributed ranks
- ``sinks``: a keyed, versioned Parquet table store (append, overwrite, upsert)
- ``plans``: bronze builds, reports, gold staging and the full refresh
- ``streaming``: continuous ingest of measurement pages
"""

__version__ = "0.1.0"
