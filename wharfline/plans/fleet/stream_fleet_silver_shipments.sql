SELECT * REPLACE (
    is_weekend IS TRUE AS is_weekend, is_expedited IS TRUE AS is_expedited, is_high_value IS TRUE AS is_high_value)
FROM {{described_shipments}}
