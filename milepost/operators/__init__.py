"""General-purpose DataFrame operators that keep tasks small regardless of key skew."""
