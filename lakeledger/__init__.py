"""Sales warehouse on Spark: raw CRM and ERP extracts to a cleaned star schema and reports."""
