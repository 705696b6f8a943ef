"""Generic DataFrame -> DataFrame operators with no domain knowledge."""
