"""Readers for the raw feeds and writers for the keyed result tables."""
