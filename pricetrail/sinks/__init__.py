"""Writers for CSV reports and for tables that are updated in place."""
