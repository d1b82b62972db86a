"""Readers and writers: landed responses, stored tables, state versions."""
