"""Column helpers: zone-free times of day, durations and their text forms."""
