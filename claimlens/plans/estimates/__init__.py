"""Sketches and samples for frequently queried metrics that don't need to be exact."""
