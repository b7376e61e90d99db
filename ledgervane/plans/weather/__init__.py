"""Jobs that enrich invoices and orders with weather data for each supplier's location."""
