"""Batch pipeline from the operational table via raw, bronze and silver to the gold star schema."""
