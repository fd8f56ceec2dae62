"""``DataFrame -> DataFrame`` operators over flights, aircraft, airlines and requests."""
