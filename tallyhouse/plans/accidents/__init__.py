"""Road accident analysis: associations between conditions, participants and accident types."""
