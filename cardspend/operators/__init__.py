"""Generic DataFrame operators used by several analyses."""
