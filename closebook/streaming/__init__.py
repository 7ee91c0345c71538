"""Structured Streaming versions of the reports and controls, maintained in stored tables.

Transactions must be counted however late they arrive, so no stream uses a watermark. Each job processes the
available data and stops, or keeps running if ``every`` is set. When restarted with the same ``output``,
it resumes where it left off.
"""
