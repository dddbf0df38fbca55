"""End-to-end jobs and reports over the consolidated fact."""
