"""Structured Streaming versions of the feed jobs: pages are processed as they land.

Every query keeps its progress in a checkpoint folder, so it can stop at any point
and resume where it stopped, and writes through sinks that make each micro-batch
visible exactly once.
"""
