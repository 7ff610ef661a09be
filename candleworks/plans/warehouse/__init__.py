"""Queries that run the warehouse jobs and return their stored output."""
