"""Jobs: each takes a session and a dataset folder and returns its result table."""
