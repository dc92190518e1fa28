"""Audits, migration checks and cleansing for the two staff source systems."""
