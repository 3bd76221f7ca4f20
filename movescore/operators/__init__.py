"""DataFrame transformations. Each processes all networks in a single query plan."""
