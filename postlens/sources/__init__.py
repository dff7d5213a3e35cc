"""Readers and writers for input tables, landing zone files, published outputs and databases."""
