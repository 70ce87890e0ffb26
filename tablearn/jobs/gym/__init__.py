"""Lifting contest jobs: regression on repetitions and competitor segmentation."""
