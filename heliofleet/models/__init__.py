"""Fit one model per inverter, string or sensor across the whole fleet in a single job."""
