"""Reports on employees, companies and offices. String comparisons are exact and lengths are in code points."""
