"""DataFrame transformations. Reading inputs and writing outputs is left to the caller."""
