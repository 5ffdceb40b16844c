"""Structured Streaming versions of the jobs.

Stateless jobs reuse the batch projections unchanged.  Per-record running
aggregates and as-of lookups run the batch operators on every micro-batch and
store each key's latest row in between; hourly counts use a watermarked
streaming aggregate whose updates land in a queryable window store; the near-in-time
pairing is a watermarked stream-stream join.  Every query writes through a
checkpoint, so a stopped job resumes without losing or repeating output.
"""
