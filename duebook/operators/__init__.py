"""DataFrame transformations: business rules and their supporting utilities."""
