"""Reusable DataFrame transformations for building facts, reports and audits."""
