"""Startup funding: company data cleaning and growth analysis by market and funding type."""
