"""Tests for the retail warehouse."""
