"""Domain-agnostic relational operators.

All operators return exact results and are designed for skewed data, where one key may hold a third of the rows.
"""
