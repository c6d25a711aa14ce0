"""End-to-end weather queries built from the operators."""
