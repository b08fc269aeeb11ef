"""Readers for planning inputs and storage for job outputs."""
