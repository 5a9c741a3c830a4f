"""Batch jobs: each reads its inputs, runs operators and models, and publishes tables."""
