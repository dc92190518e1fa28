"""Readers and writers for source tables, all supported file formats, landing zones, the catalog and databases."""
