"""Daily financial positions of organizations, built from raw invoices with Spark."""
