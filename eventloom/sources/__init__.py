"""Reading stored inputs: tables, pages, calendar files, feeds and exports."""
