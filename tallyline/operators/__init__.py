"""DataFrame transformations: business rules and reusable operators for skewed data."""
