"""Checkpointed Structured Streaming jobs over the live feeds.

Each job reads a file (or Kafka) source, applies the same operators as the
batch jobs and writes with ``foreachBatch`` into folders keyed by ``batch_id``.
A replayed batch leaves its complete folder as it is, and the checkpoint records
which offsets were processed, so a stop and restart neither loses nor repeats
a message.
"""
