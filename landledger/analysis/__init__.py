"""Analyses that span multiple subject areas, years or runs."""
