"""Book service analytics: reading and listening by title, location, user and app version."""
