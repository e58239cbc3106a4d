"""Structured Streaming jobs that incrementally update tables as transactions arrive.

Late transactions are never dropped, so no watermark could evict anything from a state store. The
jobs keep their state in Parquet tables instead. Each micro-batch reads only the days or ids it
affects and shuffles only the cards or clients it contains. Batch writes are append-only;
`StreamJob.compact` compacts the tables between runs.
"""
