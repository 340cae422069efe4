"""Dashboard queries over the star schema and the service status log."""
