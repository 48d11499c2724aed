"""Table storage and write strategies."""
