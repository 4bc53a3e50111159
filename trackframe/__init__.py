"""trackframe: distributed analytics for a music-track catalogue on Apache Spark.

The package is a set of plain functions over Spark DataFrames:

* ``trackframe.functions`` - Column expressions (list-text parsing, rounding,
  keyed random draws, vector arithmetic).
* ``trackframe.sources`` - readers and writers: track tables, raw JSON files,
  raw CSV export lines, text, JSON/CSV sinks and the search-index sink.
* ``trackframe.operators`` - DataFrame-to-DataFrame steps: cleaning,
  aggregations and rankings, geo enrichment, sampling, augmentation,
  features, clustering, regression and nearest-neighbour search.
* ``trackframe.streaming`` - Structured Streaming jobs with checkpointed,
  restartable state.
* ``trackframe.plans`` - end-to-end jobs that read the catalogue tables from a
  folder and return one result DataFrame each.

Functions never create a SparkSession; the caller owns it.
"""

__version__ = "0.1.0"
