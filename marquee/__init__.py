"""marquee: movie-catalog analytics on Spark.

The package turns raw movie records fetched from a movie-metadata web service into a clean,
typed catalog and answers ranking, search, franchise, director, genre, correlation and
yearly-trend questions over it. Every operator is a lazy ``DataFrame -> DataFrame`` step built
from Spark's own expressions, so Catalyst plans it and the work runs on the cluster.

Layout:

* ``marquee.schemas``      declared raw and clean schemas
* ``marquee.functions``    column expressions (exact rounding, joined names, metrics, labels)
* ``marquee.sources``      readers, the fetch client, landing and sinks
* ``marquee.operators``    generic verbs: clean, dedup, search, rank, aggregate, stats, merge
* ``marquee.plans``        named reports built from the verbs, each a function of
                           ``(spark, tables_dir)``
* ``marquee.streaming``    continuous landing and catalog upkeep with Structured Streaming
"""

__version__ = "0.1.0"
