"""Models trained on the ratings. Parameters are stored as tables, so they scale with the users and the catalogue."""
