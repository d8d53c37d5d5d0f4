"""cellcast: Spark-native demand forecasting over geohash cells and 15-minute slots.

The package turns a demand reading feed and a set of labelled / to-be-scored rows into
history profiles, previous-day lags, row encodings and out-of-fold target encodings, then
cross-fits boosted-tree presets, ensembles them and self-trains on the scored rows.

Layout:

- ``sources``   declared schemas, readers, validated ingest and file sinks
- ``functions`` column expressions (clock parsing, geohash parts, encodings, clipping)
- ``operators`` DataFrame -> DataFrame building blocks (profiles, lags, folds, ensembles)
- ``plans``     composed jobs that read the tables and run the operators
- ``streaming`` Structured Streaming ingest and incremental profiles
"""

from cellcast.config import Calendar, DEFAULT_CALENDAR

__all__ = ["Calendar", "DEFAULT_CALENDAR"]
