"""Reports on ladders and their leaderboards."""
