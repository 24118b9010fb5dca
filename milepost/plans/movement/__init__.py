"""Vehicle trips, tracks and travel times."""
