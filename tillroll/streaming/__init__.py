"""Structured Streaming jobs over extract deliveries, rate responses and landing CSV files.

Every job runs with a checkpoint under the shared folder, so a restart continues where the last
committed micro-batch ended: file sinks are exactly-once through their own commit log, and
``foreachBatch`` sinks record applied batch ids in a ledger so a replayed batch is skipped.
"""
