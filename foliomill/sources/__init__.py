"""Data sources and sinks: table specs, readers and stored tables."""
