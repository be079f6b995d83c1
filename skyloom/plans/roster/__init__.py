"""Poll endpoints for the roster of people in space and build tables from the responses."""
