"""DataFrame -> DataFrame transforms. None of them reads the clock or the environment."""
