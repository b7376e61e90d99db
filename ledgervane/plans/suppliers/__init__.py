"""Supplier jobs: geocoding, change history and entity resolution."""
