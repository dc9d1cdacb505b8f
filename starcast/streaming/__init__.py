"""Structured Streaming jobs.

Each job owns one folder containing its Spark checkpoint and output. The caller starts the job's
`writer` with any trigger, and `read` returns the cumulative result of the completed micro-batches.
"""
