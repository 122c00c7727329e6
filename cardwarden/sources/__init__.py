"""Readers for the bank's source tables and dropped files."""
