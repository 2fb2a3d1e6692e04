"""Batch jobs: each takes its inputs and an output folder, and writes its results there."""
