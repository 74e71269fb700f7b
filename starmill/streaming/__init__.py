"""Incremental updates to results as ratings arrive, from a stream or in named batches."""
