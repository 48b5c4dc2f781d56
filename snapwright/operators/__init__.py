"""Generic snapshot operators, independent of the order model."""
