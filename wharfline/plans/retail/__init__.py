"""Shopping-mall sales: revenue by customer, segment, category and period."""
