"""Predictive models trained on the calls table."""
