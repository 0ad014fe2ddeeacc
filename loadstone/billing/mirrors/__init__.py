"""Jobs that refresh the device mirror."""
