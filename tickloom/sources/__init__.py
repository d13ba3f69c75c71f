"""Data sources and sinks: vendor files, broker messages and the medallion layers."""
