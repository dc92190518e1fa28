"""Batch loads of the raw CSV, JSON and XML files in the landing zone."""
