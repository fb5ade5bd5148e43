"""Structured Streaming jobs. Each ``start_*`` function returns its running query.

Late rows are never dropped, so there are no watermarks. Results are independent of micro-batch
boundaries, and replaying a batch after a restart is idempotent.
"""
