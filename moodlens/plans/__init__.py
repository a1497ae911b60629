"""End-to-end jobs and the named report queries over a folder of raw input tables."""
