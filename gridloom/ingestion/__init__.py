"""Parse CSV files delivered by national teams into typed rows and quarantine invalid input."""
