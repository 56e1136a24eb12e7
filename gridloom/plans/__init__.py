"""Storage shared by the Spark driver and tasks: paths, staging, commits and the shared folder."""
