"""DataFrame-to-DataFrame building blocks; they work on batch and, where noted, streaming frames."""
