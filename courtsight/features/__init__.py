"""DataFrame transformations that build model features from raw league tables."""
