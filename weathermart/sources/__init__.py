"""Data sources and sinks: landed files, the weather service, stored tables and scratch space."""
