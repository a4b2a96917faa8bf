"""Readers of landed provider payloads and of the analysis store."""
