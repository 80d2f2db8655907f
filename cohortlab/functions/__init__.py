"""Column expressions for barcodes, gene names, expression values and missing values."""
