"""DataFrame -> DataFrame operators of the four analysis areas."""
