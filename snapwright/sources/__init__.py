"""Readers for stored tables, landing files and state."""
