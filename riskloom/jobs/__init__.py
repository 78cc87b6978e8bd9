"""Batch jobs: each reads its inputs, runs operators and models, and writes tables for reporting or downstream jobs."""
