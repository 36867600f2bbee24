"""svcpulse: service-telemetry analytics on Spark.

The package validates JSON ingest requests (service registrations, metric samples,
incidents), keeps a service registry, stores metric and incident facts, archives accepted
events to a raw zone, and computes per-service summaries and an exact-decimal health score
that is published both as a table and as JSON snapshots in a processed zone.

Layout:
  functions/  column expressions (exact means, score, JSON field rules, time and key formats)
  operators/  DataFrame -> DataFrame building blocks (validation, aggregates, joins, upsert)
  sources/    table and zone readers, snapshot and zone writers
  plans/      named jobs taking (spark, root): each reads the tables under root and returns
              a DataFrame
  streaming/  Structured Streaming versions of the ingest and health jobs
"""

__all__ = ["schemas", "session"]
