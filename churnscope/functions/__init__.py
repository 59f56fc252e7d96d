"""Shared column expressions and exact distributed statistics."""
