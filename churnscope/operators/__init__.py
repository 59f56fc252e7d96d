"""DataFrame operators and fitted stages."""
