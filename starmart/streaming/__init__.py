"""Incremental jobs over raw extracts arriving as streams of files."""
