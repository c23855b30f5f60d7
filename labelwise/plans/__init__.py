"""End-to-end jobs per data set; each takes a session and the folder holding the tables."""
