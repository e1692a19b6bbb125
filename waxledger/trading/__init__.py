"""Collector matching: offers, trading partners, swaps, swap cycles and similar collections."""
