"""Structured Streaming jobs: feed to topic, topic to lake, lake to table.

Each job is a streaming query over a file source (or Kafka) with a checkpoint;
the batch transforms of ``railyard.sources`` define what it writes, so a
stream and a batch run over the same input produce the same rows.
"""
