"""DataFrame transformations that build the feature tables."""
