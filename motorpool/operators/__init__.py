"""DataFrame -> DataFrame operators of the car pool."""
