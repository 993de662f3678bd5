"""Jobs that analyse signal history and subsequent returns."""
