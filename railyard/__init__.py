"""railyard: Spark jobs for a train-movement feed.

The package turns raw movement-feed frames into typed records, lands them in
a JSON lake partitioned by operator, loads new lake objects incrementally into
a raw table, de-duplicates and enriches the records with operator and location
lookups, checks data quality and reports how often each operator runs early,
late, on time or off route.  Every transform is a ``DataFrame -> DataFrame``
function, so the same code serves batch jobs and Structured Streaming queries.
"""

__all__ = ["schema"]
