"""plans of the vitrine library."""
