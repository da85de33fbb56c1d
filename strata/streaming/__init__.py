"""The layer jobs and run-log views driven by Structured Streaming.

Each stream checkpoints its progress; its state lives either in Spark's state
store (aggregations) or in versioned tables written by ``foreachBatch`` under
the micro-batch id, so replaying a batch after a restart overwrites the same
version instead of applying its runs twice.
"""

from strata.streaming.layers import bronze_stream, layers_stream
from strata.streaming.runlog import failure_counts_stream, latest_status_stream

__all__ = ["bronze_stream", "layers_stream", "failure_counts_stream", "latest_status_stream"]
