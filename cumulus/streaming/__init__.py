"""Structured Streaming jobs: answers kept current as rows or files arrive.

Every stream records its progress in a checkpoint under the shared store, so a restart
continues where it stopped. Output is written per micro-batch into its own
``batch=<id>`` folder with overwrite, so a batch replayed after a failure rewrites the same
folder instead of adding a copy; state merges are order-free maxima, so results do not
depend on how rows are split into batches.
"""
