"""Byte-level helpers that tasks call per file, for steps with no built-in Spark expression."""
