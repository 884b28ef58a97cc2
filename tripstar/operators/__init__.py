"""Operators on trip data: profiling, cleaning, dimensions, the fact, validation."""
