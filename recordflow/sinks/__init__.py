"""Outputs: text reports, ordered files read back in order, per-batch committed tables."""
