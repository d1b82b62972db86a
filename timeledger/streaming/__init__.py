"""Continuous sync: landed event pages consumed as a file stream."""
