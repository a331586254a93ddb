"""visitlens: per-user features and demographic predictions from web-visit logs, on Spark.

The package turns a log of web visits (one row per user, host, day, part of day, device
and place, with a request count) into per-user feature tables, learns user embeddings
and TF-IDF host features, trains cross-validated gender and age-bucket classifiers and
merges their predictions. Every step is a function from DataFrames to DataFrames:

* ``visitlens.sources``    typed readers and writers for the log, labels and lookups
* ``visitlens.functions``  column expressions: host labels, TLDs, aliases, age buckets
* ``visitlens.operators``  per-user profiles, enrichment, text, ratings, metrics, audits
* ``visitlens.plans``      multi-stage jobs: feature matrices, fold models, submission
* ``visitlens.streaming``  incremental ingest and running aggregates over the log
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
