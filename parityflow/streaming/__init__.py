"""Structured Streaming forms of the jobs that run continuously.

Each job reads a landing folder of Parquet files with a declared schema, keeps
its progress in a checkpoint folder, and writes idempotently, so stopping and
restarting from the checkpoint neither loses nor repeats rows. Jobs that wait
for event time to pass (windows, throttles, timeouts) also offer a ``drain``
that settles what is still pending once the input is known to be complete.
"""
