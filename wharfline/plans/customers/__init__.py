"""Profiling, cleansing and export jobs for the leisure-goods shop's customer data."""
