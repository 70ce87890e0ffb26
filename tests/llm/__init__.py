"""Tests for the corpus operators. All texts, insults and archives used here are synthetic."""
