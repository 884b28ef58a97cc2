"""Reusable column expressions (flags, calendar parts, ratios, rounding)."""
