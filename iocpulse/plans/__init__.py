"""Whole jobs composed from the operators: archive runs and restarts."""
