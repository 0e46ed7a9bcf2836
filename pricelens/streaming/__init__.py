"""Structured Streaming loaders that merge landed batches into the lake and tables."""
