"""Micro-batch jobs: file-source streams with checkpoints and exactly-once state."""
