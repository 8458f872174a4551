"""Generic DataFrame operators, independent of the weather and retail domains."""
