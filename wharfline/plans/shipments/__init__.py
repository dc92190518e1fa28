"""Shipment table keys, value distributions and storage layout."""
