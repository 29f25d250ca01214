"""postlens: keyword-scoped social-post analytics on Spark.

Captures keyword-filtered post feeds into checkpointed archives with
Structured Streaming, ranks languages, time zones, influential authors and
hashtags with the DataFrame API, and writes chart-ready result files.

Layout:
    schema      declared post schema and result layouts
    session     session settings and shared work folders
    functions/  column expressions (text, time, JSON records)
    sources/    table, capture-file and result-file readers and writers
    operators/  DataFrame -> DataFrame analyses
    plans/      multi-step reports that read once and write results
    streaming/  capture streams, live counters, keyed-table merges
    jobs        one entry point per analysis, taking (spark, data_dir)
"""

__version__ = "0.1.0"
