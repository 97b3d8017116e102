"""Structured Streaming loads: order-line revisions merged into the current table, and the waste feed
de-duplicated into the waste table. Both use ``foreachBatch`` with a checkpoint, so a restart resumes
from the last committed micro-batch and a replayed batch changes nothing."""
