"""Jobs for high-dimensional feature vectors with existing cluster labels."""
