"""frontdesk: walk-in clinic queue analytics on Apache Spark.

The front desk of a walk-in clinic sends a stream of commands (open the day,
add a patient, call the next one, skip, close).  This package turns that
command log, and the tables of the operational database, into queue state,
wait estimates, session reports, patient records, text-message outboxes and
data-quality checks for every clinic and day at once, as DataFrame jobs and
Structured Streaming queries.

Layout:
    sources/    typed readers and writers (Parquet, JSON request bodies, JDBC)
    functions/  column expressions shared by the jobs (rounding, labels, dates)
    operators/  DataFrame -> DataFrame transforms (dedupe, replay, windows)
    plans/      end-to-end jobs: read tables from a folder, return results
    streaming/  Structured Streaming forms of the ingest and queue jobs
"""

__version__ = "0.1.0"
