"""Structured Streaming jobs that keep the store current as change feeds arrive.

Every job uses ``foreachBatch``: a micro-batch is merged with the same set-based operators as
the batch jobs and published as store version ``batch_id + 1``. A rerun of a batch after a
failure republishes the same version from the same input. Changes may arrive in any order and
more than once: the price stream drops repeated change numbers with Structured Streaming's
own checkpointed deduplication, and the line streams keep every distinct change of a line, from
which the change-number-order result follows exactly.
"""
