"""Readers, loaders and catalog tables."""
