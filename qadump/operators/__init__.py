"""DataFrame -> DataFrame steps of the loader."""
