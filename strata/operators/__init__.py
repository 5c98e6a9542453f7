"""Generic, skew-tolerant DataFrame operators. None needs all rows of a hot key in one task."""
