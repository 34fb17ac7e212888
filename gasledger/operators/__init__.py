"""DataFrame transformations that do not read from or write to a store."""
