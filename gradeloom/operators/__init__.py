"""Generic DataFrame-to-DataFrame operators with no grading-specific logic."""
