"""Readers for the shop's input data and writers for job outputs."""
