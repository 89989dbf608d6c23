"""DataFrame-to-DataFrame building blocks, independent of the listing schema."""
