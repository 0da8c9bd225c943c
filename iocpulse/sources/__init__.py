"""Readers for the landing log and the state tables of earlier runs."""
