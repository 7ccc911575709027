"""Column expressions shared by batch and streaming jobs.

Every helper returns a ``Column`` built from built-in Spark functions, so it
stays inside whole-stage code generation; only the Avro decoder falls back to
an Arrow-batched pandas UDF when the spark-avro package is not installed.
"""
