"""Structured Streaming jobs: silver rows and raw documents processed as they arrive.

Every job reads files with ``readStream``, keeps its progress in a checkpoint folder and runs
with ``trigger(availableNow=True)``, so an hourly scheduler can start it, let it catch up and
stop it. State that later rows can revise (staged ticks, latest prices, signals) lives in tables
updated per micro-batch by ``foreachBatch``; each update is idempotent, so a batch replayed after
a failure leaves the same tables.
"""
