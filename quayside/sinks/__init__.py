"""Writers for cleaned CSV, JSON reports, staging tables and relational warehouses."""
