"""Crawl planning: what to fetch next from a rate-limited source."""
