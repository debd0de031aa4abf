"""Readers and writers at the edges: landing files, stored layers, named tables."""
