"""Operators that prepare text for training language models: archives, filters, duplicates, packing."""
