"""Structured Streaming loads of message feeds into the graph store."""
