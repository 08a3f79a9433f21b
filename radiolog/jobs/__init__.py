"""Batch jobs that update the store or publish files. Each is safe to interrupt and rerun."""
