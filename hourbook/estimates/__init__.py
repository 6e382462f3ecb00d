"""Sketches and sampling for approximate queries."""
