"""Preparing text for training language models: archives, filters, near-copies, mixing."""
