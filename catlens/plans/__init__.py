"""Composed reports and ready-to-run jobs."""
