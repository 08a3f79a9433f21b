"""Queries against the store: call logs and user lookups, for single or bulk requests."""
