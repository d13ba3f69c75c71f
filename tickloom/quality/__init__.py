"""Data-quality reports on vendor files, live feeds and the stored layers."""
