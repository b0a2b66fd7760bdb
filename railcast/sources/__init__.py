"""Readers for the landed tables and writers for produced tables."""
