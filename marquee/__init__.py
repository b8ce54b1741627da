"""marquee: movie-rating analytics and recommendation jobs on Spark.

The package is a set of plain functions from DataFrames to DataFrames:

* ``sources``   -- declared schemas, table readers, stored keyed tables and result folders
* ``functions`` -- Column-level helpers (hashes, bins, display values)
* ``operators`` -- DataFrame operators: cleaning, catalogue, statistics, splits,
  factor models, recommendation, co-recommendation and serving
* ``plans``     -- named jobs over a folder of input tables, each a function of
  ``(spark, data_dir)`` returning a DataFrame
* ``streaming`` -- Structured Streaming jobs over the rating feed and the request log
"""

__version__ = "0.1.0"
