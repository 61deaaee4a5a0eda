"""DataFrame -> DataFrame operators, keyed by ``sensor_id``."""
