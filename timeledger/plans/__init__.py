"""Whole plans: the reports, the sync and SQL access to the stored tables."""
