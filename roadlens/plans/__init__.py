"""Ready-made queries: each takes a session and the folder holding the tables."""
