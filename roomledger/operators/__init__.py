"""DataFrame-to-DataFrame operators over the booking tables."""
