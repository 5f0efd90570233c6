"""Batch jobs that read stored inputs, chain operators and persist the outputs."""
