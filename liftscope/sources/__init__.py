"""Readers for input files and writers for job outputs."""
