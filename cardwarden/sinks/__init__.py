"""Writers for fact tables, the report and external databases."""
