"""DataFrame operators of the load, each a pure DataFrame to DataFrame function."""
