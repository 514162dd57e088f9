"""Domain jobs: each module turns one domain's raw tables into its tables and reports."""
