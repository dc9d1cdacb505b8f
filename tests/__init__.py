"""Tests for starcast."""
