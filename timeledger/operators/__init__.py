"""DataFrame-to-DataFrame operators over the landed inputs and stored tables."""
