"""Fleet logistics: bronze, silver and gold layers and reports for staff, cities and shipments."""
