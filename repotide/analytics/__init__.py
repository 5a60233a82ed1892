"""Analyses of the feeds and histories beyond the standard reports."""
