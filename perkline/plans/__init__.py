"""End-to-end jobs that connect the operators and clustering to the storage layers."""
