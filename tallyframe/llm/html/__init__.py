"""Extract visible text from HTML pages. See ``extraction`` for the entry point."""
