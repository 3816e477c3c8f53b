"""Structured Streaming jobs that incrementally update tables as rows and files arrive.

Releases restate cases years after they were filed, so the jobs set no watermark and never drop
late data. Results are independent of arrival order, batch sizes and restarts.
"""
