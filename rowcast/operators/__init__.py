"""DataFrame-to-DataFrame transformations that do not read or write caller-supplied paths."""
