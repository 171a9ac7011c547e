"""Sinks that write results as tables, wide-format sheets and database rows."""
