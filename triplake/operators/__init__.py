"""Generic DataFrame operators, independent of the taxi domain."""
