"""Readers for fleet tables, file directories, portal exports and yearly archives."""
