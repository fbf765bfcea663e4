"""Writers for tables, named documents and images."""
