"""Batch jobs that compose operators and persist their output. Every job can be safely interrupted and rerun."""
