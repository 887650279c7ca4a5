"""Scans that parse landed source files and staging lines into typed rows and report unreadable input."""
