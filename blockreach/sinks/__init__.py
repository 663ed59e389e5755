"""Writers for tables and map layers."""
