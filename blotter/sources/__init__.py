"""Readers of the complaint extract and side tables, and writers of results."""
