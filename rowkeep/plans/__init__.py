"""Jobs: each reads the tables under a folder and returns its result as a DataFrame."""
