"""Jobs that build indicator records from bars and keep them up to date."""
