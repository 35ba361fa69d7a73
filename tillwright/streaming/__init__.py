"""Structured Streaming jobs: intraday sales, inventory deltas, archive append and
device state, each with saved progress so a restart resumes exactly once.

Results that change (update mode) are written per micro-batch to
``<folder>/updates/batch_id=N``; rewriting a batch after a restart replaces
that batch's folder, so delivery is idempotent by batch id, and the current
result is the latest row per key.
"""
