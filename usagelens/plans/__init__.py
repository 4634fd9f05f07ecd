"""Jobs over a folder of stored tables: each function takes a session and the
folder and returns its report as a DataFrame."""
