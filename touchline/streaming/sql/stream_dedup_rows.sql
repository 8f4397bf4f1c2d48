SELECT DISTINCT * FROM sheet_rows
