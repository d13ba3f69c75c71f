"""PII detection and redaction using only built-in Spark functions.

High-recall patterns generate candidate spans (`candidates`), and gradient-boosted trees classify
them by format and context (`model`). The trees run as a single SQL expression over each text, with
no shuffle or Python UDFs (`redaction`). `examples` provides annotated text to get started.
"""
