"""Tests for the wattlake package."""
