"""rentlens: rental-listing analytics and recommendations on Apache Spark.

Every job is a function from DataFrames to DataFrames, so Catalyst plans the
whole pipeline: extraction from stored pages, loading landed JSON lines into a
typed listing table, browsing, market reports, favourites and clustering-based
recommendations.  Streaming variants keep the tables current as input lands.
"""

__version__ = "0.1.0"
