"""Batch jobs that save their results: cleaning, incremental loads, the dashboard and exports."""
