"""Relational building blocks over DataFrames: flatten, filter, join, geocode, aggregate, rank."""
