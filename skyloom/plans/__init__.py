"""Batch jobs, one package per domain."""
