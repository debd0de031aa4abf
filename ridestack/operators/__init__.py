"""Lazy ``DataFrame -> DataFrame`` operators over the trip layers."""
