"""Data marts stored alongside the star schema and refreshed incrementally by batch."""
