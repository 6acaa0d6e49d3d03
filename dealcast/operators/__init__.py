"""Generic DataFrame operators that take column names and are robust to key skew."""
