"""streaming of the vitrine library."""
