"""Tests for the weather warehouse."""
