"""DataFrame -> DataFrame operators of the weather job."""
