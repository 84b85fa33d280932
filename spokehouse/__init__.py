"""spokehouse: a dimensional data warehouse for a chain of bicycle stores, built on Spark.

Raw operational tables (dated full extracts of dimension sources and event tables with
arrival times) are staged, conformed into slowly changing dimensions and fact tables, and
reported on. Every operator is a DataFrame transformation; loads are Spark jobs that write
Parquet and record what they did in an audit log.

Layout:
    sources/    reading source tables, CSV ingest, the warehouse table store
    functions/  column expressions: money arithmetic, Gregorian and Solar Hijri calendars
    operators/  generic relational building blocks: integrity checks, SCD types 0-3,
                surrogate keys, staging, fact builders, graph walks, sketches, models
    plans/      the retail model: loaders, whole-warehouse jobs and reports
    streaming/  Structured Streaming jobs over order and card-use feeds
"""

__all__ = ["session"]
