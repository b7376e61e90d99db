"""Structured Streaming jobs that keep the batch pipeline's tables up to date as rows and files arrive.

Late data is never dropped, so no job uses a watermark. Each job can be stopped at any time: writes
are idempotent, so a micro-batch replayed by Spark produces the same tables.
"""
