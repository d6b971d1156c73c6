"""Models fitted to the stored topology."""
