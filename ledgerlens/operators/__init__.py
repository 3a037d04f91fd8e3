"""DataFrame-to-DataFrame operators over all companies at once."""
