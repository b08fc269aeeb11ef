"""Jobs that build and maintain a stored plan."""
