"""Fact tables and reports by subject: production, money, area, transition, emissions and water."""
