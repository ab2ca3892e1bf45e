"""DataFrame -> DataFrame steps of the panel jobs and their analyses."""
