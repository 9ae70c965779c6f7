"""DataFrame-to-DataFrame operators over metadata tables."""
