"""Load galaxy records into a keyed table, then audit and report on it."""
