"""Atomic table writes, so that an interrupted job never corrupts previously published data."""
