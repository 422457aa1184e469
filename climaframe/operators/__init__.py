"""DataFrame-to-DataFrame analytics over the reading archives."""
