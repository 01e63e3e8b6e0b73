-- The incremental table must equal the table built from all rows at once.
-- include: daily_sales_table
