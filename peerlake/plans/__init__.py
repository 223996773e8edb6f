"""Whole jobs built from the operators and sinks."""
