"""Generic DataFrame operators that take column names and contain no music-specific logic."""
