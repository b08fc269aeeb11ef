"""Tests for the lanewright library."""
