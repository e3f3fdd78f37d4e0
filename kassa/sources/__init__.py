"""Readers, schemas and sinks for the shop exports and request feeds."""
