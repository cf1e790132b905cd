"""ETL jobs that load landed files into the Silver table and publish reports from it."""
