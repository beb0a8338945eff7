"""A scalable n-gram language model stored as memory-mapped Elias-Fano tries. See ``model`` for the entry points."""
