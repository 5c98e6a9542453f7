"""Table definitions as DataFrame transformations. Nothing in this package writes data."""
