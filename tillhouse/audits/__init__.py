"""Post-load audits of commits, files, data quality and star schema integrity."""
