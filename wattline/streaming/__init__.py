"""Structured Streaming jobs that incrementally update the warehouse tables.

The jobs accept arbitrarily late data, so none uses a watermark. Per-row state is kept in time-partitioned tables
rather than the state store, where it would grow without bound; each micro-batch reads only the time range it affects.
Every job can be restarted from its checkpoint without losing or duplicating rows.

Keep-first deduplication retains the first row by ``seq`` or path within the earliest micro-batch containing the key.
Backlogs of those inputs are never split across micro-batches, so this ordering is overridden only when a row arrives
after its key has already been written.
"""
