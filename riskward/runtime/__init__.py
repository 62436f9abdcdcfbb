"""Cluster runtime helpers: shared storage, checkpoints, size checks and Python tasks."""
