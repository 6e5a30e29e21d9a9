"""cinerank: a collaborative-filtering engine built on Spark SQL, pyspark.ml and Structured Streaming.

It loads landed movie-catalog and rating CSV lines into validated, de-duplicated tables, trains
explicit-feedback ALS models on reproducible splits, and serves predicted ratings, per-user top-k
lists and catalog lookups as DataFrames.

Layout:
    functions/  column expressions (CSV fields, id checks, hashing, dot products)
    sources/    landed-line readers, line parsers and versioned table storage
    operators/  DataFrame -> DataFrame building blocks (upserts, splits, scoring, top-k, audits)
    plans/      end-to-end jobs over a folder of landed tables
    streaming/  Structured Streaming ingest, model refresh and request replay
"""

__version__ = "0.1.0"
