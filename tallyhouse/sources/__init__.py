"""Reading inputs and storing results: tables, workbooks, CSV files, the versioned store and the catalog."""
