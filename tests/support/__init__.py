"""Test data and naive reference implementations used to verify job output."""
