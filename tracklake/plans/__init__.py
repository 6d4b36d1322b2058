"""Jobs: each function takes a session and the folder holding the tables, reads
what it needs, builds the plan and returns the resulting DataFrame."""
