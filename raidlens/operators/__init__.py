"""DataFrame-to-DataFrame operators over landed and normalized tables."""
