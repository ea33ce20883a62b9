"""Tests for the corpus operators and pipeline."""
