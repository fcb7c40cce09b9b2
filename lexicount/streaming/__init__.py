"""Structured Streaming forms of the counting jobs.

The query's checkpoint says which input was taken, so a restarted query
resumes with no row lost or counted twice.  Each micro-batch publishes what it
adds to the totals to ``<output>/batch_id=<n>``; a re-run batch overwrites its
own folder, which keeps publishing idempotent.  The current value of a key is
the sum of its published counts, which ``published_totals`` gives after every
batch.  The running top-N report adds up only words that can be in it.
"""

__all__ = [
]
