"""Reusable DataFrame transformations shared by the load, report and streaming jobs."""
