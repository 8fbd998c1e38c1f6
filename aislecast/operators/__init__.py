"""DataFrame transformations for features, hierarchy rollups, accuracy and financial metrics."""
