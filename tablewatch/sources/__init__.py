"""Reading inputs and storing monitor histories."""
