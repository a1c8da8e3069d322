"""DataFrame-to-DataFrame forum operators."""
