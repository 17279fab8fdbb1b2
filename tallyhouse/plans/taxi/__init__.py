"""Taxi trips: the daily summary by payment type."""
