"""Queries that reshape, enrich and summarize tables, and that build calendars."""
