"""Reading raw extracts, writing and reading star tables, exports and catalog loads."""
