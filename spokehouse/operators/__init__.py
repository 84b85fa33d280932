"""Generic relational operators: each takes and returns DataFrames and works on any schema."""
