"""DataFrame-to-DataFrame transformations. Operators do not write output tables."""
