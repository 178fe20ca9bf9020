"""Incremental versions of the clean layer, the reports and the quality counters.

The order export (and, where needed, the voucher export) arrives as a Structured
Streaming source. Each micro-batch is processed with ``foreachBatch``: the batch's
new lines are merged into tables kept in a shared folder, and the published results
are built from running totals. Every write of a batch goes to its
own attempt folder and becomes visible only through a commit marker, so a batch
replayed after a restart is either skipped (already committed) or redone cleanly.
"""

from salesdeck.streaming.incremental import (
    STREAM_ROLLUPS,
    OrderStreamJob,
    read_result,
    start_order_stream,
)

__all__ = ["STREAM_ROLLUPS", "OrderStreamJob", "read_result", "start_order_stream"]
