"""DataFrame-to-DataFrame operators over the store and request tables."""
