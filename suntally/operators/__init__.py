"""DataFrame transformations that process all plants at once and do not read or write tables."""
