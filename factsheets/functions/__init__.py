"""Column expressions for factsheet texts, cells, links and listing pages."""
