"""DataFrame operators: ``DataFrame -> DataFrame`` steps of the flight data work."""
