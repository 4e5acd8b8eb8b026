"""Structured Streaming variants of the jobs: each keeps a table current as rows arrive.

All sinks go through ``foreachBatch`` and write idempotently by batch id, and
every query keeps its progress in a checkpoint folder, so a query stopped at
any point and restarted produces the same final table, with no row lost or
applied twice.
"""
