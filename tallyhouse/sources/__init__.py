"""Reading and writing: Parquet inputs, published tables, CSV uploads and exports, and JDBC."""
