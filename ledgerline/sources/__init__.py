"""Where sales data comes from and goes to: Parquet tables, the sales store,
CSV files and uploaded spreadsheets."""
