"""Prepare staging files from the raw listings, population estimates and cumulative feeds."""
