"""Test suite for starloom."""
