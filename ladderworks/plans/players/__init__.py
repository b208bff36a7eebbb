"""Reports on individual players and their social graph."""
