"""Batch jobs that keep the tables up to date. Every job is safe to rerun after a failure."""
