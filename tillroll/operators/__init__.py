"""Reusable DataFrame transformations: cleaning stages and skew-safe primitives."""
