"""railcast: railway-station weather and seismic-report jobs on Apache Spark.

The package turns landed feed responses (map-service station queries, weather
provider answers, seismic report lists and report documents) into typed,
layered tables: raw, silver (cleaned and typed) and gold (complete rows).

Layout
------
``sources``    readers for the landed tables, declared schemas, table sinks
``functions``  column expressions (geodesy, JSON leaves, coordinate parsing)
``operators``  DataFrame operators Spark lacks (radius join, connected
               components, distributed dense numbering, point-in-polygon,
               document flattening, latest-row-per-key)
``plans``      end-to-end jobs; each job function takes ``(spark, root)``
``streaming``  Structured Streaming variants of the incremental jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
