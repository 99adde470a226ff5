"""Shared column expressions for parsing, monetary arithmetic, tax and dates."""
