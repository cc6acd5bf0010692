"""Structured Streaming versions of the staging and star builds."""
