"""Test helpers: synthetic tables, row comparison and brute-force reference implementations."""
