SELECT * FROM commit_lineage
