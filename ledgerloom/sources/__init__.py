"""Raw data ingestion and export: declared schemas, CSV part files and untyped exports."""
