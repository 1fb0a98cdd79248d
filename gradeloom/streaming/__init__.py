"""Structured Streaming jobs for the grade postings feed and incoming document files.

Each call processes the files added to the ``landing`` directory since the last run, updates its tables
in ``output``, and returns the result. Without a landing directory, it replays the warehouse's copy
of the feed. Results are independent of micro-batch boundaries, arrival order and restarts.
"""

from gradeloom.streaming.documents import stream_document_import, stream_grade_documents
from gradeloom.streaming.monitoring import (
    stream_daily_postings,
    stream_grading_sessions,
    stream_verdict_reversals,
)
from gradeloom.streaming.wide import stream_term_averages, stream_wide_upsert

__all__ = [
    "stream_daily_postings",
    "stream_document_import",
    "stream_grade_documents",
    "stream_grading_sessions",
    "stream_term_averages",
    "stream_verdict_reversals",
    "stream_wide_upsert",
]
