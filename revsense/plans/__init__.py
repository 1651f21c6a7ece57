"""Named jobs taking (spark, tables_dir), with equivalent SQL constants where a result has one."""
