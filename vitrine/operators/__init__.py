"""operators of the vitrine library."""
