"""Jobs that replicate the crew contact table from an operational database using several sync strategies."""
