"""Column expressions shared by the jobs. All use Spark built-ins rather than Python UDFs."""
