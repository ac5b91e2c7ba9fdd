"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Exports arrive months late, so no job sets a watermark or drops late data. Regardless of arrival order and
micro-batch boundaries, each job produces the same final result as its batch counterpart for the same input.
"""
