"""Estimates from sketches and samples, for when exact results are too expensive to compute."""
