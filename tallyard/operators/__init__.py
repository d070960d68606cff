"""Generic DataFrame transformations that do not depend on any specific input table."""
