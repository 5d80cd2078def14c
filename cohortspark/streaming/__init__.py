"""Tables updated incrementally with Structured Streaming.

Registrars back-date and correct records for months, so these streams have no watermark and never drop late data.
Each aggregation keeps one small state row per key and is partially aggregated before the shuffle. The enrolment
stream must also deduplicate log rows redelivered at any later time, so its state grows with the distinct row count.
"""
