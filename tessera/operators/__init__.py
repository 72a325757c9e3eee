"""DataFrame-to-DataFrame operators for the three data domains."""
