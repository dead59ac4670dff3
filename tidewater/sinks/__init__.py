"""Writers: delimited text export, dated and sharded tables, JDBC loads, outbound messages."""
