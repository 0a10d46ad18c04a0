"""Structured Streaming versions of the ingest and fact jobs.

Every stream reads files landing in a folder under a declared schema and
records its progress in a checkpoint folder, so a stopped job resumes where
it left off. Each ``run_*`` function processes what has landed so far
(``availableNow``) and returns when done; schedulers call it repeatedly, or
a long-running deployment swaps the trigger for a processing-time one.
"""

from starmart.streaming.jobs import (
    read_fact_stream_output,
    read_review_scores,
    run_fact_append,
    run_order_ingest,
    run_review_scores,
    run_revenue_by_month,
)

__all__ = [
    "read_fact_stream_output",
    "read_review_scores",
    "run_fact_append",
    "run_order_ingest",
    "run_review_scores",
    "run_revenue_by_month",
]
