"""Reading, writing and storing tables: declared schemas, exports, the keep-last history store."""
