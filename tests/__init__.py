"""Tests for the casebook library."""
