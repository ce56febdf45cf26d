"""Structured Streaming forms of the jobs.

Every stream job reads with a fixed schema, writes through a checkpointed sink and can be
stopped and restarted from its checkpoint without losing or repeating output. Keyed state
lives in Spark's state store (RocksDB); custom per-key logic runs in
``transformWithStateInPandas`` processors (:mod:`tidewatch.streaming.processors`).
"""
