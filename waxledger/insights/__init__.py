"""Summaries of albums, artists and collectors, and data quality reports."""
