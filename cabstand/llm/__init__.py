"""Prepare text for training language models: extract, filter, deduplicate, mix, format, tokenize and shard it.

The rest of the library does not depend on this package.
"""
