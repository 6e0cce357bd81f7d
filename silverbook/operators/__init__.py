"""Relational building blocks: reshaping, keys, dimensions and facts."""
