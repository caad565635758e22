"""DataFrame transformations and the lightweight fitted objects that parameterise them."""
