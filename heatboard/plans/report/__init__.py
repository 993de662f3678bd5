"""Jobs that turn indicator records into panels, rankings, charts and pages."""
