"""Document tokenization and packing into training sequences."""
