"""DataFrame -> DataFrame operators for event analytics."""
