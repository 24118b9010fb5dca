"""Load, compact, correct and export the report archive."""
