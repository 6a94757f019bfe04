"""Synchronize the store with the upstream source."""
