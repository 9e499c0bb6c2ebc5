"""Test suite for tillroll."""
