"""Generic DataFrame operators, independent of the review tables and file I/O."""
