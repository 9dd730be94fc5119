"""Tests for the jobatlas library."""
