"""Intermediate data storage and safe publishing of job results."""
