"""Incremental table maintenance and exports for downstream consumers."""
