"""sources of the vitrine library."""
