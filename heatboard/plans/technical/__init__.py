"""Technical analysis jobs for individual price series."""
