"""Readers for typed tables, raw JSON API responses and CSV histories."""
