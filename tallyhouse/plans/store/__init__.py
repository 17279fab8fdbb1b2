"""Game store: key audits, player libraries, achievement history, reviews and the activity mart."""
