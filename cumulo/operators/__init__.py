"""DataFrame-to-DataFrame building blocks of the weather queries."""
