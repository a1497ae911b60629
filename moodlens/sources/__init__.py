"""Readers for the raw inputs and the versioned result-table storage."""
