"""Generic DataFrame operators: checked lookup joins and distributed ranking."""
