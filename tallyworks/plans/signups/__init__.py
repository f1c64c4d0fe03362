"""Signup funnel analysis."""
