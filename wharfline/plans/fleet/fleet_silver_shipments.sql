SELECT * FROM {{described_shipments}} WHERE isfinite(shipment_weight_kg) AND shipment_weight_kg > 0
