"""Tests for the generic DataFrame operators."""
