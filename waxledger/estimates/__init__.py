"""Approximate aggregates from mergeable sketches, for when exact results do not justify a shuffle."""
