"""DataFrame transformations that each process all keys at once."""
