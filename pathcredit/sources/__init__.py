"""Schemas, readers, side-file cleaning and writers."""
