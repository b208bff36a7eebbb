"""Typed views of the landed feeds, and their archive."""
