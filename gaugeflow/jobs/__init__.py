"""Batch jobs that compose operators and write their outputs, rejected records and reports."""
