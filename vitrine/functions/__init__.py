"""functions of the vitrine library."""
