"""Batch jobs that combine operators and models to read inputs and write tables and reports."""
