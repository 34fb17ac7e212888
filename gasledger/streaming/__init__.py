"""Structured Streaming versions of the batch jobs.

Revisions can arrive arbitrarily late, so no query uses a watermark. The balance job keeps the
latest revision of each figure in Spark's keyed state. All other state lives in the store's tables,
where each micro-batch reads only the days it affects. Every sink is idempotent, which together with
checkpointing gives exactly-once semantics.
"""
