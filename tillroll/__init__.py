"""tillroll: receipt analytics on Spark.

Turns raw exports of a shopping-rewards app (user, brand and receipt documents, plus raw
delivery text) into typed model tables, answers brand and spend questions over them, audits
their quality, and merges new deliveries in batch or as a stream.

Layers:

* ``sources``   - reading document exports and raw delivery lines, versioned table sinks.
* ``functions`` - Column expressions shared by every job (dates, money, brand words, JSON).
* ``operators`` - reusable DataFrame operators (keep-first, dense ids, ranking, profiles,
  connected components, exact medians, a token-vote classifier).
* ``plans``     - the model builds, business analytics, audits and delivery merges.
* ``streaming`` - Structured Streaming ingest of deliveries.
* ``jobs``      - one ``(spark, source_dir) -> DataFrame`` entry point per query.
"""

__version__ = "0.1.0"
